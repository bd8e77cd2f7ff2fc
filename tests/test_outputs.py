"""What the jobs write: sorted text lines, one output per key, overwrite and
fail-if-exists behaviour, and reported counters."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from recordflow.plans import contacts, lines, plays, salaries, staff, texts, transactions


def text_of(folder) -> list[str]:
    """Lines of the part files of ``folder``, in part-file name order."""
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        data = open(path, "rb").read().decode("utf-8")
        out.extend(data.split("\n")[:-1])
    return out


def utf8_sorted(values):
    return sorted(values, key=lambda v: v.encode("utf-8"))


def test_word_count_writes_sorted_lines_and_refuses_to_overwrite(spark, sf_tiny, scratch):
    out = os.path.join(scratch, "wc")
    counts = texts.word_count_job(spark, sf_tiny, output=out)
    written = text_of(out)
    words = [line.rsplit("\t", 1)[0] for line in written]
    assert words == utf8_sorted(words)
    assert sorted(written) == sorted(f"{r[0]}\t{r[1]}" for r in counts.collect())
    with pytest.raises(Exception):
        texts.word_count_job(spark, sf_tiny, output=out)


def test_customer_totals_replace_earlier_output(spark, sf_tiny, scratch):
    out = os.path.join(scratch, "ct")
    transactions.customer_totals_job(spark, sf_tiny, output=out)
    result = transactions.customer_totals_job(spark, sf_tiny, output=out)
    rows = sorted(result.collect(), key=lambda r: r["cust_id"].encode())
    assert text_of(out) == [f"{r['name']}\t{r['txn_count']}\t{r['total']}" for r in rows]


def test_contact_batches_one_output_per_file_and_batch(spark, sf_tiny, scratch):
    out = os.path.join(scratch, "cb")
    batches = contacts.contact_batch_job(spark, sf_tiny, output=out).collect()
    folders = glob.glob(os.path.join(out, "file=*", "batch=*"))
    assert len(folders) == len({(r["file"], r["batch"]) for r in batches})
    sizes = [len(text_of(f)) for f in folders]
    assert max(sizes) <= 3 and sum(sizes) == len(batches)
    assert all(len(glob.glob(os.path.join(f, "part-*"))) == 1 for f in folders)
    one = sorted(folders)[0]
    offsets = [int(line.split("\t", 1)[0]) for line in text_of(one)]
    assert offsets == sorted(offsets)


def test_salary_bands_written_per_band_sorted_by_country(spark, sf_tiny, scratch):
    out = os.path.join(scratch, "bands")
    salaries.salary_band_job(spark, sf_tiny, output=out)
    bands = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "band=*")))
    assert {"band=0", "band=1", "band=2"} <= set(bands)
    for band in glob.glob(os.path.join(out, "band=*")):
        countries = [line.split("\t", 1)[0] for line in text_of(band)]
        assert countries == utf8_sorted(countries)


def test_place_sort_writes_each_country_together_sorted(spark, sf_tiny, scratch):
    out = os.path.join(scratch, "places")
    ordered = lines.place_sort_job(spark, sf_tiny, output=out).collect()
    keys = [(r["country"].encode(), r["place"].encode()) for r in ordered]
    assert keys == sorted(keys, key=lambda k: (k[0], [-b for b in k[1]] + [1]))
    folders = glob.glob(os.path.join(out, "country=*"))
    assert len(folders) == len({r["country"] for r in ordered})
    for folder in folders:
        places = [line.split(",", 1)[1].split(",")[0] for line in text_of(folder)]
        assert places == sorted(places, key=lambda v: v.encode(), reverse=True)


def test_top_salaries_written_ascending(spark, sf_tiny, scratch):
    out = os.path.join(scratch, "top")
    rows = salaries.top_salaries_job(spark, sf_tiny, output=out).collect()
    assert [r["salary"] for r in rows] == sorted(r["salary"] for r in rows)
    assert [int(line.split("\t")[1]) for line in text_of(out)] == [r["salary"] for r in rows]


def test_counters_are_reported(spark, sf_tiny, scratch):
    out = os.path.join(scratch, "births")
    kept = lines.birth_age_job(spark, sf_tiny, output=out)
    counters = json.loads(text_of(os.path.join(out, "counters"))[0])
    assert counters == {"over_thirty": kept.count()}
    out = os.path.join(scratch, "zero")
    zero = salaries.zero_experience_job(spark, sf_tiny, output=out)
    counters = json.loads(text_of(os.path.join(out, "counters"))[0])
    assert counters["zero_experience"] == zero.count()
    out = os.path.join(scratch, "games")
    parsed = lines.game_lines_parse(spark, sf_tiny, output=out)
    counters = json.loads(text_of(os.path.join(out, "counters"))[0])
    total = spark.read.parquet(os.path.join(sf_tiny, "game_lines.parquet")).count()
    assert counters["lines"] == total and counters["left_out"] == total - parsed.count()


def test_sorted_key_outputs(spark, sf_tiny, scratch):
    jobs = [(plays.track_shares_job, "\t"), (lines.name_target_count_job, "\t"),
            (staff.staff_grade_broadcast_job, "\t"), (staff.staff_union_job, "\t"),
            (texts.token_count_job, "\t"), (contacts.contact_filter_job, "\t")]
    for i, (job, sep) in enumerate(jobs):
        out = os.path.join(scratch, f"k{i}")
        job(spark, sf_tiny, output=out)
        keys = [line.split(sep, 1)[0] for line in text_of(out)]
        assert keys == utf8_sorted(keys), job.__name__


def test_validation_quarantine_and_typed_rows(spark, sf_tiny, scratch):
    out = os.path.join(scratch, "val")
    checked = transactions.txn_validation_job(spark, sf_tiny, output=out)
    valid = spark.read.parquet(os.path.join(out, "valid"))
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    assert dict(valid.dtypes)["amount"] == "decimal(18,2)" and dict(valid.dtypes)["purchase_date"] == "date"
    assert valid.count() + bad.count() == checked.count()
    counters = json.loads(text_of(os.path.join(out, "counters"))[0])
    by_reason = {r[0]: r[1] for r in checked.groupBy("reason").count().collect()}
    assert counters["valid"] == by_reason.get(None, 0)
    for reason in transactions.REASONS:
        assert counters[reason] == by_reason.get(reason, 0)


def test_grade_join_fails_without_the_grades_file(spark, sf_tiny, scratch):
    data = os.path.join(scratch, "data")
    spark.read.parquet(os.path.join(sf_tiny, "staff.parquet")).write.parquet(os.path.join(data, "staff.parquet"))
    with pytest.raises(Exception):
        staff.staff_grade_broadcast_job(spark, data, output=os.path.join(scratch, "out"))


def test_upserts_rerun_without_duplicates(spark, sf_tiny, scratch):
    table = os.path.join(scratch, "current")
    first = transactions.txn_latest_version(spark, sf_tiny, table=table, version=0)
    again = transactions.txn_latest_version(spark, sf_tiny, table=table, version=1)
    assert again.count() == again.select("txn_id").distinct().count() == first.count()
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    people = os.path.join(scratch, "staff")
    one = staff.current_staff_job(spark, sf_tiny, table=people, version=0, output=os.path.join(scratch, "l0"))
    two = staff.current_staff_job(spark, sf_tiny, table=people, version=1, output=os.path.join(scratch, "l1"))
    assert [tuple(r) for r in one.collect()] == [tuple(r) for r in two.collect()]


def test_daily_merge_skips_days_already_merged(spark, sf_tiny, scratch):
    store = transactions.totals_table(spark, os.path.join(scratch, "totals"))
    txns = transactions.txns(spark, sf_tiny)
    with_buyer = txns.filter("cust_id IS NOT NULL")
    days = sorted(r[0] for r in with_buyer.select(transactions._day_number("ingested_at")).distinct().collect())
    assert transactions.merge_day(spark, txns, store, days[0]) == 1
    assert transactions.merge_day(spark, txns, store, days[0]) == 0
    assert transactions.merge_days(spark, txns, store) == len(days) - 1
    assert transactions.merge_days(spark, txns, store) == 0
    got = sorted(map(tuple, store.read().select("cust_id", "txn_count").collect()))
    want = sorted(map(tuple, txns.filter("cust_id IS NOT NULL").groupBy("cust_id").count().collect()))
    assert got == want


def test_skewed_grade_join_gives_the_rows_of_the_broadcast_join(spark, sf_tiny, scratch):
    data = os.path.join(scratch, "data")
    for table, name in (("staff", "staff"), ("staff_grades", "staff_grades"), ("staff_grades", "grade_history")):
        spark.read.parquet(f"{sf_tiny}/{table}.parquet").write.parquet(f"{data}/{name}.parquet")
    shipped = staff.staff_grade_broadcast_job(spark, data, output=os.path.join(scratch, "a"))
    shuffled = staff.staff_grade_skewed_join(spark, data, output=os.path.join(scratch, "b"))
    assert sorted(map(tuple, shipped.collect())) == sorted(map(tuple, shuffled.collect()))


def test_upserts_of_different_rows_leave_the_union(spark, sf_tiny, scratch):
    rows = spark.read.parquet(f"{sf_tiny}/txn_details.parquet")
    people = spark.read.parquet(f"{sf_tiny}/staff.parquet")
    for part in (0, 1):
        rows.where(F.pmod(F.crc32("txn_id"), F.lit(2)) == part).write.parquet(f"{scratch}/{part}/txn_details.parquet")
        people.where(F.pmod(F.crc32("emp_id"), F.lit(2)) == part).write.parquet(f"{scratch}/{part}/staff.parquet")
    for part in (0, 1, 0):
        txns = transactions.txn_latest_version(spark, f"{scratch}/{part}", table=f"{scratch}/txns")
        staff.current_staff_job(spark, f"{scratch}/{part}", table=f"{scratch}/staff")
    assert txns.count() == rows.select("txn_id").distinct().count()
    assert staff.current_staff_job(spark, f"{scratch}/1", table=f"{scratch}/staff").count() \
        == people.select("emp_id").distinct().count()


def test_late_rows_are_told_to_the_fraction_of_a_second(spark, scratch):
    rows = [("01-01-2012", "2012-01-08 00:00:00"), ("01-01-2012", "2012-01-08 00:00:00.5")]
    (spark.createDataFrame(rows, "txn_date string, ingested_at string")
     .select(*[F.lit(None).cast("string").alias(c) for c in ("txn_id", "cust_id", "amount", "category", "product",
                                                             "city", "state", "payment")],
             "txn_date", F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"))
     .write.parquet(f"{scratch}/txn_details.parquet"))
    assert [tuple(r) for r in transactions.late_txn_counts(spark, scratch).collect()] == [("2012-01", 2, 1, 168)]


def test_long_country_text_is_written(spark, scratch):
    long = "x" * 300
    (spark.createDataFrame([(f"{long},b",), (f"{long},c",), ("a,b",)], "value string")
     .write.parquet(f"{scratch}/place_lines.parquet"))
    lines.place_sort_job(spark, scratch, output=f"{scratch}/out")
    folders = glob.glob(f"{scratch}/out/country=*")
    assert sorted(text_of(f) for f in folders) == [["a,b"], [f"{long},c", f"{long},b"]]


def test_word_count_of_a_folder(spark, scratch):
    os.makedirs(f"{scratch}/in/sub")
    for name, data in (("a.txt", "\ufeffone two\r\ntwo"), ("sub/b.txt", "one\x0bx\n\n two ")):
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(data)
    texts.text_folder_word_count(spark, f"{scratch}/in", f"{scratch}/out")
    assert text_of(f"{scratch}/out") == ["one\t1", "one\x0bx\t1", "two\t3"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        texts.text_folder_word_count(spark, f"{scratch}/in", f"{scratch}/out")


def test_amounts_too_large_for_a_total_are_still_valid(spark, scratch):
    rows = [("toys", "12345678901234567890.00"), ("toys", "1.50"), ("toys", "n/a")]
    empty = ", ".join(f"cast(null as string) {c}" for c in ("txn_id", "txn_date", "cust_id", "product", "city", "state", "payment"))
    (spark.createDataFrame(rows, "category string, amount string")
     .selectExpr("*", *empty.split(", "), "cast(null as timestamp_ntz) ingested_at").write.parquet(f"{scratch}/txn_details.parquet"))
    row = transactions.spend_by_category(spark, scratch).first()
    assert (row["txn_count"], row["valid_count"], float(row["total"])) == (3, 2, 1.5)
