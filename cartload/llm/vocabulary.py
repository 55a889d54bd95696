"""Lowercase word lists."""

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at are this from or an not have
    der die das und in zu den von mit ist des nicht sich auf für im ein eine als dem auch es
    le la les de des du et un une en que qui est dans pour par sur pas au avec ce il
    el la los las de del y que en un una por con para se no es su al lo como más
    """.split())

# English words that often start a sentence and are not treated as names when capitalized.
SENTENCE_OPENERS = tuple("""
    how what when where which who why if then each every he she they we you i his her their
    there these those after before but so find calculate compute solve suppose given let
    """.split())

# English numbers that are written as one word.
NUMBER_WORDS = tuple("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
    """.split())

# Units grouped by category: length, mass, volume, time, currency and miscellaneous.
UNITS = tuple("""
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml milliliter milliliters liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
    percent degree degrees mph kph watt watts volt volts
    """.split())
