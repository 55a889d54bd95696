"""URL filtering with explicit rules, falling back to gradient-boosted trees when none matches.

The model uses only lexical features (lengths, depth, digits, entropy, parameters) and the block
rates of labeled URLs with the same host suffixes, so it can classify a page before it is fetched.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.expressions import ascii_lower, let, ratio
from cartload.operators.joins import lookup_join
from cartload.storage.scratch import materialize, materialize_with_metrics, workspace

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SUFFIX_LABELS = (1, 2)
_NUM_FOLDS = 5
_PRIOR_WEIGHT = 10
_EXAMPLES_PER_TASK = 25_000


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier. If all labels were equal, ``trees`` is None and every score is ``prior``."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    prior: float


def train_url_model(
    labeled_urls: DataFrame,
    max_examples: int = 200_000,
    num_trees: int = 16,
    max_depth: int = 4,
) -> UrlModel:
    """Train a model on ``url`` and ``blocked``, dropping rows where either is null.

    Suffix statistics use all distinct rows. The trees are fitted on a hash-based sample of about
    ``max_examples`` of them. Each example gets out-of-fold statistics to prevent target leakage.
    """
    examples = labeled_urls.select(
        "url", F.col("blocked").cast("int").alias("label")
    ).dropna()
    fold = F.pmod(F.xxhash64("url"), F.lit(_NUM_FOLDS)).cast("int")
    with workspace(labeled_urls.sparkSession) as scratch:
        examples, metrics = materialize_with_metrics(
            _with_host_and_path(examples.distinct()).withColumn("fold", fold),
            scratch,
            examples=F.count("*"),
            prior=F.coalesce(F.avg("label"), F.lit(0.0)),
        )
        base_model = UrlModel(
            None, materialize(_count_by_suffix(examples)), metrics["prior"]
        )
        if metrics["prior"] in (0, 1):
            return base_model

        is_sampled = (
            F.pmod(F.xxhash64("url", "label"), F.lit(metrics["examples"]))
            < max_examples
        )
        sample = _with_features(examples.filter(is_sampled), base_model, F.col("fold"))
        num_partitions = (
            min(metrics["examples"], max_examples) // _EXAMPLES_PER_TASK + 1
        )
        sample = materialize(
            sample.select("features", "label").repartition(num_partitions), scratch
        )
        classifier = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=0
        )
        return UrlModel(classifier.fit(sample), base_model.suffixes, base_model.prior)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model ``score``.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches, a
    score above ``threshold`` blocks the URL. A null URL or one without ``://`` has an empty host
    and path. Each input row produces one output row, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    urls = _with_host_and_path(pages.select("page_id", url.alias("url")))
    if model.trees is None:
        scored = urls.withColumn("score", F.lit(model.prior))
    else:
        predictions = model.trees.transform(
            _with_features(urls, model, own_fold=F.lit(-1))
        )
        scored = predictions.withColumn("score", vector_to_array("probability")[1])

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [F.when(_matches_rule(rule), rule.name) for rule in sorted_rules]
    rule_verdicts = [F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules]
    model_verdict = F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        F.coalesce(*rule_names, F.lit(None).cast("string")).alias("rule"),
        F.coalesce(*rule_verdicts, model_verdict).alias("verdict"),
        "score",
    )


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    path = F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 2)
    return urls.withColumns({"host": extract_host(F.col("url")), "path": path})


def _matches_rule(rule: UrlRule) -> Column:
    matches_host = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
    return matches_host & F.col("path").startswith(rule.path)


def _host_suffix(labels: int) -> Column:
    return F.concat(F.lit(f"{labels}:"), F.substring_index("host", ".", -labels))


def _count_by_suffix(examples: DataFrame) -> DataFrame:
    """Count the total and blocked examples per host suffix and fold."""
    suffix = F.explode(F.array(*map(_host_suffix, _SUFFIX_LABELS)))
    fold_filters = [F.col("fold") == fold for fold in range(_NUM_FOLDS)]
    return (
        examples.select(suffix.alias("suffix"), "fold", "label")
        .groupBy("suffix")
        .agg(
            F.array(*map(F.count_if, fold_filters)).alias("seen"),
            F.array(
                *(
                    F.count_if(in_fold & (F.col("label") == 1))
                    for in_fold in fold_filters
                )
            ).alias("blocked"),
        )
    )


def _with_features(urls: DataFrame, model: UrlModel, own_fold: Column) -> DataFrame:
    def sum_out_of_fold(counts_col: str) -> Column:
        counts = [
            F.when(own_fold != fold, F.col(counts_col)[fold])
            for fold in range(_NUM_FOLDS)
        ]
        return sum(F.coalesce(count, F.lit(0)) for count in counts)

    num_examples = sum_out_of_fold("seen")
    num_blocked = sum_out_of_fold("blocked")
    block_rate = (num_blocked + _PRIOR_WEIGHT * model.prior) / (
        num_examples + _PRIOR_WEIGHT
    )
    df = urls.withColumn("features", _lexical_features())
    for labels in _SUFFIX_LABELS:
        join_keys = urls.select(_host_suffix(labels).alias("suffix"))
        df = df.withColumn("suffix", _host_suffix(labels))
        df = (
            lookup_join(df, model.suffixes, "suffix", "left", join_keys)
            .withColumn(
                "features",
                F.concat("features", F.array(F.log1p(num_examples), block_rate)),
            )
            .drop("suffix", "seen", "blocked")
        )
    return df.withColumn("features", array_to_vector(F.col("features")))


def _lexical_features() -> Column:
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    features = [
        *(F.length(text) for text in (url, host, path, query)),
        *(ratio(count_matches(text, "[0-9]"), F.length(text)) for text in (url, host)),
        *(let(text, _entropy) for text in (url, host)),
        count_matches(path, "[^/]+"),
        count_matches(host, "[^.]+"),
        count_matches(host, "-"),
        count_matches(query, "[^&]+"),
        count_matches(url, "%[0-9A-Fa-f]{2}"),
        F.length(F.regexp_extract(path, r"\.(\w{1,8})$", 1)),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def char_probability(character: Column) -> Column:
        return 1 - F.length(F.replace(text, character)) / F.length(text)

    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    probabilities = F.transform(characters, char_probability)
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
