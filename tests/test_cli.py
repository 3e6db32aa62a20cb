"""The command-line entry point runs a job to idle over an input folder."""

from rillflow.__main__ import main
from rillflow.plans.calls import hop_call_stats_late
from rillflow.streaming.windowed import read_partials
from rillflow.tables import load
from tests.streams import write_part


def test_tumble_count_all_until_idle(spark, small_dir, scratch):
    assert main(["tumble_count_all", "--input", small_dir, "--state", scratch, "--until-idle"]) == 0
    table = read_partials(spark, f"{scratch}/table", [])
    assert sum(r.cnt for r in table.collect()) == load(spark, small_dir, "keyed_value").count()


def test_call_statistics_flush_open_windows_at_the_end(spark, scratch, capsys):
    # Made-up calls: the numbers are placeholders, not real subscribers.
    rows = [("s", "00000000001", "00000000002", "success", t, 2, i) for i, t in enumerate((1000, 9000, 9500, 2000))]
    write_part(f"{scratch}/calls", "call_log", rows, 0)
    main(["hop_call_stats", "--input", f"{scratch}/calls", "--state", f"{scratch}/stats", "--until-idle"])
    folder = capsys.readouterr().out.split("all windows in ")[1].strip()
    expected = hop_call_stats_late(spark, f"{scratch}/calls").collect()
    assert sorted(map(tuple, spark.read.parquet(folder).collect())) == sorted(map(tuple, expected)) != []
