"""Small exact cases for joins, lookups, ranking, sinks and partitioning."""

import time

import pytest
from pyspark.sql import functions as F

from rillflow.operators import joins as J
from rillflow.operators import ranking as R
from rillflow.operators import text as T
from rillflow.operators.enrich import async_enrich
from rillflow.plans import keyed
from rillflow.sinks import files as K
from rillflow.sinks.lists import FolderLists, folder_list_contents, push_partitions
from rillflow.sinks.topics import header, messages
from rillflow.sinks.upsert import read_upserts, upsert_writer


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def sides(spark):
    names = spark.createDataFrame([(7, "Ida"), (8, None), (9, "Ole")], "id int, name string")
    cities = spark.createDataFrame([(7, "Łódź"), (7, "Bern"), (10, "Oslo")], "id int, city string")
    return names, cities


def test_outer_joins(sides):
    names, cities = sides
    assert _rows(names.join(cities, "id", "left")) == [
        (7, "Ida", "Bern"), (7, "Ida", "Łódź"), (8, None, None), (9, "Ole", None)]
    right = names.join(cities, "id", "right").select(cities["id"], "name", "city")
    assert _rows(right) == [(10, None, "Oslo"), (7, "Ida", "Bern"), (7, "Ida", "Łódź")]
    assert len(names.join(cities, "id", "full").collect()) == 5


def test_nested_pairs_flatten_to_inner_join(sides):
    names, cities = sides
    pairs = J.nested_pairs(names, cities, "id", "person", "residence")
    flat = pairs.select("person.id", "person.name", "residence.city")
    assert _rows(flat) == _rows(names.join(cities, "id"))


def test_lookup_latest_version_and_misses(spark):
    people = spark.createDataFrame([(1, "Ida"), (2, "Ole"), (3, "nobody"), (4, None), (5, "Ida ")], "pid int, name string")
    ages = spark.createDataFrame([("Ole", 61, 1), ("Ida", 33, 5), ("Ole", None, 4), ("Ida", 32, 2)],
                                 "name string, age int, version bigint")
    out = J.lookup(people, "name", J.latest_by_version(ages, "name", ["age"]), "name", ["age"])
    assert _rows(out) == [(1, "Ida", 33), (2, "Ole", None), (3, "nobody", None), (4, None, None), (5, "Ida ", None)]


def test_side_file_must_exist_once(spark):
    side = spark.createDataFrame([("a.txt", "x\ny"), ("b.txt", ""), ("b.txt", "")], "path string, content string")
    content = lambda path: spark.range(1).select(J.side_file_content(side, path)).first()[0]
    assert content("a.txt") == "x\ny"
    for path in ("missing.txt", "b.txt"):
        with pytest.raises(Exception, match="exactly one side file"):
            content(path)


def test_first_rows_per_key(spark):
    rows = [(5, "pear", 0), (9, "fig", 1), (7, "plum", 2), (5, "kiwi", 3), (9, "nut", 4), (5, "date", 5),
            (7, "apple", 6), (9, "lime", 7)]
    df = spark.createDataFrame(rows, "key int, name string, seq int")
    assert [r.name for r in R.first_rows(df, "seq", 3).collect()] == ["pear", "fig", "plum"]
    firsts = R.group_first_rows(df, "key", [F.col("seq")], 2)
    assert sorted(r.name for r in firsts.collect()) == ["apple", "fig", "kiwi", "nut", "pear", "plum"]
    smallest = R.group_first_rows(df, "key", [F.col("name"), F.col("seq")], 2)
    assert sorted(r.name for r in smallest.collect()) == ["apple", "date", "fig", "kiwi", "lime", "plum"]
    top = R.global_top_rows(df, [F.col("key").asc(), F.col("name").desc()], 5)
    assert [r.name for r in top.orderBy("rank").collect()] == ["pear", "kiwi", "date", "plum", "apple"]



def test_sort_within_partitions_keeps_rows_in_place(spark):
    df = spark.createDataFrame([(i, i % 3, (i * 7) % 5) for i in range(40)], "seq int, key int, value int").repartition(4, "seq")
    before = {r.seq: r.p for r in df.select("seq", F.spark_partition_id().alias("p")).collect()}
    out = R.sort_within_partitions(df, [F.col("key"), F.col("value").desc(), F.col("seq")]).collect()
    assert all(before[r.seq] == r.part for r in out)
    for part in {r.part for r in out}:
        rows = sorted((r for r in out if r.part == part), key=lambda r: r.pos)
        assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda r: (r.key, -r.value, r.seq))


def test_parity_partition_places_rows(spark):
    df = spark.createDataFrame([(i, k) for i, k in enumerate([1, 2, 3, 4, 5, 6, -3, -4])], "seq bigint, key bigint")
    out = keyed.parity_partition_rows(df).select("key", F.spark_partition_id().alias("p")).collect()
    assert all(r.p == r.key % 2 for r in out)


def test_csv_round_trip_keeps_odd_values(spark, scratch):
    # Made-up values chosen to stress quoting: commas, quotes, empty text, nulls, white space.
    rows = [("a,b", 1), ('say "hi"', 2), ("", 3), (None, 4), ("  padded\t", 5), ("back\\slash", 6)]
    df = spark.createDataFrame(rows, "s string, n bigint")
    K.write_csv(df, f"{scratch}/csv")
    assert _rows(K.read_csv(spark, f"{scratch}/csv", "s string, n bigint")) == _rows(df)


def test_csv_reader_fails_on_malformed_line(spark, scratch):
    path = f"{scratch}/bad"
    import os

    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as f:
        f.write("s1,x,y,success,12,notanumber\n")
    from rillflow.sources.files import call_csv

    with pytest.raises(Exception):
        call_csv(spark, path).collect()


def test_upsert_log_keeps_latest_row(spark, scratch):
    write = upsert_writer(f"{scratch}/t")
    write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v bigint"), 0)
    write(spark.createDataFrame([("a", 2)], "k string, v bigint"), 1)
    write(spark.createDataFrame([("a", 2)], "k string, v bigint"), 1)
    assert _rows(read_upserts(spark, f"{scratch}/t", ["k"])) == [("a", 2), ("b", 1)]


def test_folder_lists_count_pushes(spark, scratch):
    df = spark.createDataFrame([("x",), ("y",), ("x",)], "v string").repartition(2)
    push_partitions(df, F.lit("l"), F.col("v"), lambda: FolderLists(f"{scratch}/lists"))
    assert _rows(folder_list_contents(spark, f"{scratch}/lists")) == [("l", "x", 2), ("l", "y", 1)]


def test_message_headers(spark):
    df = spark.createDataFrame([("s1", 3, 7)], "id string, p int, o bigint")
    msgs = messages(df, F.col("id"), key=F.col("id"), headers={"source_offset": F.col("o")})
    row = msgs.select(F.col("key").cast("string").alias("k"), header("source_offset").alias("h")).first()
    assert (row.k, row.h) == ("s1", "7")


_CALLS: dict = {}


def _counted_call(row):
    import threading
    import time

    lock = _CALLS.setdefault("lock", threading.Lock())
    with lock:
        _CALLS["active"] = _CALLS.get("active", 0) + 1
        _CALLS["peak"] = max(_CALLS.get("peak", 0), _CALLS["active"])
    time.sleep(0.01)
    with lock:
        _CALLS["active"] -= 1
        peak = _CALLS["peak"]
    return {"v": row["v"], "w": row["v"] * 2, "peak": peak}


def _stuck_call(row):
    import time

    time.sleep(2)
    return {"v": row["v"], "w": 0}


def test_async_enrich_bounds_and_timeout(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 21)], "v bigint").coalesce(1)
    out = async_enrich(df, _counted_call, "v bigint, w bigint, peak int", capacity=3, threads=8).collect()
    assert sorted((r.v, r.w) for r in out) == [(i, 2 * i) for i in range(1, 21)]
    assert 1 <= max(r.peak for r in out) <= 3
    with pytest.raises(Exception):
        async_enrich(df, _stuck_call, "v bigint, w bigint", capacity=2, timeout_s=0.2).collect()


def test_partition_tokenize_runs_teardown(spark):
    lines = spark.createDataFrame([("p", 1, "Héllo, wörld_1!"), ("p", 2, ""), ("p", 3, "...")],
                                  "path string, line_no bigint, line string")
    out = T.tokenize_partitions(lines)
    assert _rows(out) == [("p", 1, 1, "H"), ("p", 1, 2, "llo"), ("p", 1, 3, "w"), ("p", 1, 4, "rld_1"), ("p", 2, 1, "")]


def test_csv_source_reads_the_same_rows_as_a_stream(spark, scratch):
    from rillflow.sources.files import call_csv
    from rillflow.streaming.runner import append_to_folder, run_until_idle

    # Made-up call rows: the numbers are placeholders, not real subscribers.
    rows = [(" s1", "00000000001", None, "success", 1000, 5), ("s2", "00000000002", "a,b", "fail\t", 2000, None)]
    df = spark.createDataFrame(rows, "sid string, call_out string, call_in string, call_type string, "
                                     "call_time bigint, duration bigint")
    K.write_csv(df, f"{scratch}/calls")
    run_until_idle(append_to_folder(call_csv(spark, f"{scratch}/calls", stream=True), f"{scratch}/out"),
                   f"{scratch}/ck")
    assert _rows(spark.read.parquet(f"{scratch}/out")) == _rows(df) == _rows(call_csv(spark, f"{scratch}/calls"))


def test_one_stuck_call_among_fast_ones_fails_in_time(spark):
    def call(row):
        time.sleep(5 if row["v"] == 0 else 0.01)
        return {"v": row["v"]}

    with pytest.raises(Exception, match="took longer"):
        async_enrich(spark.range(400).coalesce(1).toDF("v"), call, "v bigint", capacity=4, timeout_s=0.5).collect()


def test_enrichment_keeps_large_integers_beside_nulls(spark):
    df = spark.createDataFrame([(9007199254740993,), (None,)], "v bigint")
    assert _rows(async_enrich(df, lambda row: row, "v bigint")) == [(9007199254740993,), (None,)]


def test_csv_values_with_line_breaks_read_back(spark, scratch):
    rows = [("a\nb", 1), ('"\r\n', 2), ("", 3), (None, 4)]
    K.write_csv(spark.createDataFrame(rows, "s string, n int"), f"{scratch}/csv")
    assert _rows(K.read_csv(spark, f"{scratch}/csv", "s string, n int")) == sorted(rows, key=repr)
