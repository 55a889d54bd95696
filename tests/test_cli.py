import json

from cartload.cli import REPORTS, main
from tests.support.deliveries import DAY, MONTHLY_UPLOADS, RUN
from tests.support.frames import collect_sorted_tuples
from tests.support.uploads import read_zone_files, upload


def test_cli_monthly_load_end_to_end(spark, tmp_path, capsys):
    zone_args = [
        f"--{zone}={tmp_path / zone}"
        for zone in ("raw", "warehouse", "archive", "rejects")
    ]

    def run_cli(*args, status=0):
        assert main([*zone_args, "--database=command_line", *args], spark) == status
        return "".join(capsys.readouterr())

    upload(tmp_path / "raw", MONTHLY_UPLOADS)
    assert "no dataset is named 'Orders'" in run_cli("load", "Orders", status=1)
    assert "there is no table" in run_cli("report", "revenue_summary", status=1)
    assert "held 0" in run_cli("hold-broken", "orders")

    output = run_cli("load", f"--run-date={RUN}", f"--today={RUN}")
    assert [json.loads(line)["inserted"] for line in output.splitlines()] == [2, 2, 2]
    assert "future_order_date" in run_cli("rejects", "orders")
    assert "compacted 0" in run_cli("compact", "orders")

    for name in REPORTS:
        assert (
            run_cli("report", name, f"--day={DAY}").count("\n|")
            >= (name != "unsold_products") + 1
        )
    run_cli("report", "revenue_summary", f"--output={tmp_path / 'summary'}")
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "summary"))) == [
        (2, 25.5, 12.75)
    ]

    run_cli("restore", str(RUN))
    assert read_zone_files(tmp_path / "raw") == MONTHLY_UPLOADS
