"""Small hand-built cases for the operators, including odd and null rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from homelens.functions.ids import home_id_from
from homelens.functions.noise import is_noise
from homelens.functions.sampling import permutation_positions, sample_size
from homelens.functions.timeparse import clock_seconds, reading_timestamp, whole_number
from homelens.operators import activity as act
from homelens.operators import consumption as co
from homelens.operators import features as fe
from homelens.operators import intervals as iv
from homelens.operators import ordering
from homelens.operators import rawlog as rl

D = dt.datetime


def test_noise_rules_are_raw_case_sensitive_substrings(spark):
    rows = [("On", None, None), (None, None, None), ("state", None, None), ("State", None, None),
            ("5 kWh", None, None), ("20 °C", None, None), ("20 ºC", None, None),
            (None, "Luz pared", None), (None, "Red", None), (None, None, " - "), (None, "Window", None)]
    df = spark.createDataFrame(rows, "text1 string, text2 string, text3 string")
    kept = [tuple(r) for r in df.filter(~is_noise()).collect()]
    assert kept == [("On", None, None), (None, None, None), ("state", None, None), ("20 ºC", None, None),
                    (None, "Red", None), (None, "Window", None)]


def test_strict_reading_times(spark):
    values = ["2025-03-03 10:00:00", "2025-03-03T10:00:00", "2025-13-03 10:00:00", "#VALUE!", "", "sin fecha",
              "2025-03-03", "2025-03-03 10:00", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    parsed = [r[0] for r in df.select(reading_timestamp("s")).collect()]
    assert parsed[:2] == [D(2025, 3, 3, 10), D(2025, 3, 3, 10)]
    assert parsed[2:] == [None] * 7


def test_clock_and_id_parsing(spark):
    df = spark.createDataFrame(
        [("9:05:00", "53.0"), ("09:05:00", "53"), ("25:10:00", "53.5"), ("12:61:00", None), ("bad", "x"), (None, "")],
        "c string, i string",
    )
    got = [tuple(r) for r in df.select(clock_seconds("c"), whole_number("i")).collect()]
    assert got == [(32700, 53), (32700, 53), (None, None), (None, None), (None, None), (None, None)]


def test_home_id_from_paths(spark):
    df = spark.createDataFrame([("in/YH-00000042-log.csv",), ("other.csv",), ("yh-00000042.csv",), (None,)], "p string")
    assert [r[0] for r in df.select(home_id_from("p")).collect()] == ["YH-00000042", None, None, None]


def test_dedup_keeps_first_row_with_its_nulls(spark):
    df = spark.createDataFrame(
        [("H", 1, D(2025, 1, 1, 10), None), ("H", 2, D(2025, 1, 1, 10), 9.0), ("H", 3, D(2025, 1, 1, 11), 1.0)],
        "home_id string, seq long, ts timestamp_ntz, luz_cocina double",
    )
    got = sorted(tuple(r) for r in co.dedup_readings(df).select("seq", "luz_cocina").collect())
    assert got == [(1, None), (3, 1.0)]


def test_time_range_inclusive_and_inverted(spark):
    df = spark.createDataFrame([("H", i, D(2025, 1, 1, 10 + i)) for i in range(3)], "home_id string, seq long, ts timestamp_ntz")
    assert co.filter_time_range(df, "2025-01-01 10:00:00", "2025-01-01 11:00:00").count() == 2
    assert co.filter_time_range(df, "2025-01-01 11:00:00", "2025-01-01 10:00:00").count() == 3


def test_totals_of_an_all_null_sensor_are_zero(spark):
    df = spark.createDataFrame([("H", 1, None), ("H", 2, None)], "home_id string, seq long, luz_cocina double")
    assert co.sensor_totals(df, ["luz_cocina"]).collect()[0]["total"] == 0.0


@pytest.mark.parametrize("bucket_rows", [2, 1 << 16])
def test_linear_fill_by_position(spark, bucket_rows):
    values = [None, 10.0, None, None, 40.0, None]
    df = spark.createDataFrame([("H", "s", i + 1, v) for i, v in enumerate(values)], "home_id string, sensor string, pos long, watts double")
    out = ordering.fill_linear(df, ["home_id", "sensor"], "pos", "watts", bucket_rows=bucket_rows)
    assert [r["watts"] for r in out.orderBy("pos").collect()] == [None, 10.0, 20.0, 30.0, 40.0, 40.0]
    both = ordering.fill_linear(df.withColumn("other", -F.col("watts")), ["home_id"], "pos", ["watts", "other"], bucket_rows, "filled_")
    assert [(r["watts"], r["filled_watts"], r["filled_other"]) for r in both.orderBy("pos").collect()] == [
        (raw, fill, fill and -fill) for raw, fill in zip(values, [None, 10.0, 20.0, 30.0, 40.0, 40.0])
    ]


def test_box_statistics_follow_the_n_p_minus_half_rule(spark):
    df = spark.createDataFrame([("H", "s", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "home_id string, sensor string, watts double")
    r = co.box_stats(df).collect()[0]
    assert (r["n"], r["q1"], r["median"], r["q3"]) == (8, 2.5, 4.5, 6.5)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == (1.0, 7.0, 1)


def test_box_statistics_with_repeated_values_and_one_value(spark):
    df = spark.createDataFrame(
        [("H", "a", 5.0), ("H", "a", 5.0), ("H", "a", 1.0), ("H", "b", 3.0)], "home_id string, sensor string, watts double"
    )
    got = {r["sensor"]: r for r in co.box_stats(df).collect()}
    # a: sorted 1, 5, 5 -> positions 0.25, 1.0, 1.75
    assert (got["a"]["q1"], got["a"]["median"], got["a"]["q3"]) == (2.0, 5.0, 5.0)
    assert (got["b"]["q1"], got["b"]["median"], got["b"]["q3"], got["b"]["n_outliers"]) == (3.0, 3.0, 3.0, 0)


@pytest.mark.parametrize("bucket", [1, 1 << 16])
def test_day_segments_of_a_newest_first_log(spark, bucket):
    clocks = ["08:00:00", "07:00:00", "07:00:00", "23:30:00", "bad", "06:00:00", "22:00:00"]
    raw = spark.createDataFrame([("YH-00000001", i + 1, c, "5.0", "On") for i, c in enumerate(clocks)],
                                "home_id string, seq long, event_time string, event_id string, marquee_text string")
    valid = rl.classify_rows(raw).filter(F.col("clock_sec").isNotNull() & F.col("sensor_id").isNotNull())
    seg = ordering.count_rises(valid, ["home_id"], "seq", "clock_sec", ordering.seq_bucket("seq", bucket), "day_index")
    assert [r["day_index"] for r in seg.orderBy("seq").collect()] == [0, 0, 0, 1, 1, 2]
    catalog = spark.createDataFrame([("log", "Registro", "logs/YH-00000001-raw.xlsx", None, dt.date(2025, 1, 10))],
                                    "kind string, label string, path string, model_key string, as_of date")
    dated, rejected = rl.date_log(raw, catalog), rl.rejected_rows(raw, catalog)
    days = [r["ts"].day for r in dated.orderBy("seq").collect()]
    assert days == [10, 10, 10, 9, 9, 8]
    assert [(r["seq"], r["reason"]) for r in rejected.collect()] == [(5, "bad_time")]


def test_rank_within_equals_a_plain_window(spark):
    rows = [("A" if i % 3 else "B", i, D(2025, 1, 1) + dt.timedelta(minutes=17 * (i % 11))) for i in range(200)]
    df = spark.createDataFrame(rows, "home_id string, seq long, ts timestamp_ntz")
    from homelens.functions.timeparse import hour_index

    split = ordering.rank_within(df, ["home_id"], [F.col("ts").desc(), F.col("seq")], hour_index("ts"), bucket_descending=True)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("home_id").orderBy(F.col("ts").desc(), "seq")))
    assert sorted(tuple(r) for r in split.collect()) == sorted(tuple(r) for r in plain.collect())


def test_next_in_order_crosses_buckets(spark):
    ts = [D(2025, 1, 1, h, m) for h, m in [(0, 0), (0, 30), (2, 0), (5, 15)]]
    df = spark.createDataFrame([("H", t) for t in ts], "home_id string, ts timestamp_ntz")
    from homelens.functions.timeparse import hour_index

    out = ordering.next_in_order(df, ["home_id"], "ts", hour_index("ts"), "nxt").orderBy("ts").collect()
    assert [r["nxt"] for r in out] == ts[1:] + [None]


def _events(spark, rows):
    return spark.createDataFrame(rows, "home_id string, seq long, ts timestamp_ntz, sensor_id int")


def test_interval_summary_is_end_anchored_and_zero_filled(spark):
    ev = _events(spark, [("H", 1, D(2024, 1, 1, 0, 0, 0), 1), ("H", 2, D(2024, 1, 1, 23, 59, 59), 1),
                         ("H", 3, D(2024, 1, 3, 12), 2), ("H", 4, D(2024, 1, 4), 3)])
    got = {(r["interval_start"].day, r["sensor_id"]): r["n"] for r in iv.interval_summary(ev).collect()}
    assert len(got) == 9
    assert got[(1, 1)] == 2 and got[(3, 2)] == 1
    assert sum(got.values()) == 3
    one_day = _events(spark, [("H", 1, D(2024, 1, 1, 1), 1), ("H", 2, D(2024, 1, 1, 5), 2)])
    assert iv.interval_summary(one_day).count() == 0


def test_seven_hour_buckets_drop_the_oldest_remainder(spark):
    ev = _events(spark, [("H", 1, D(2024, 1, 1, 1), 1), ("H", 2, D(2024, 1, 2, 20), 1), ("H", 3, D(2024, 1, 3, 1), 1)])
    grid = iv.interval_grid(iv.time_bounds(ev), 25200).orderBy("bucket").collect()
    # 48 hours between the first and last midnights hold 6 whole 7-hour buckets.
    assert [r["interval_start"] for r in grid][:2] == [D(2024, 1, 2, 17), D(2024, 1, 2, 10)]
    assert len(grid) == 6
    counts = iv.sparse_counts(ev, 25200).collect()
    assert [(r["interval_start"], r["n"]) for r in counts] == [(D(2024, 1, 2, 17), 1)]
    with pytest.raises(ValueError):
        iv.interval_grid(iv.time_bounds(ev), 0)


def test_magnitude_is_the_day_total_minus_one(spark):
    ev = _events(spark, [("H", 1, D(2024, 1, 1, 1), 1), ("H", 2, D(2024, 1, 1, 2), 1), ("H", 3, D(2024, 1, 1, 3), 1),
                         ("H", 4, D(2024, 1, 3, 1), 2), ("H", 5, D(2024, 1, 3, 2), 2), ("H", 6, D(2024, 1, 3, 3), 2),
                         ("H", 7, D(2024, 1, 3, 4), 2), ("H", 8, D(2024, 1, 4, 1), 2)])
    got = {r["day"].day: (r["event_total"], r["magnitude"]) for r in iv.bucket_totals(iv.bucket_rows(ev)).collect()}
    assert got == {1: (3, 2), 2: (0, -1), 3: (4, 3)}


def test_z_scores_use_population_deviation(spark):
    rows = [("H", D(2024, 1, d), 1, float(v)) for d, v in [(1, 1), (2, 2), (3, 3)]] + \
           [("H", D(2024, 1, d), 2, 7.0) for d in (1, 2, 3)]
    feats = spark.createDataFrame(rows, "home_id string, interval_start timestamp_ntz, feature int, value double")
    z = {(r["feature"], r["interval_start"].day): r["z"] for r in fe.standardize(feats).collect()}
    assert [round(z[(1, d)], 6) for d in (1, 2, 3)] == [-1.224745, 0.0, 1.224745]
    assert [z[(2, d)] for d in (1, 2, 3)] == [0.0, 0.0, 0.0]


def test_sample_sizes_and_positions():
    assert [sample_size(n, 0.3) for n in (4, 5, 10, 15, 30)] == [1, 2, 3, 4, 9]
    assert permutation_positions(10) == [2, 9, 6]
    assert permutation_positions(1) == []


def _daily(spark, totals):
    rows = [("H", dt.date(2024, 1, 1) + dt.timedelta(days=i), int(t)) for i, t in enumerate(totals)]
    return spark.createDataFrame(rows, "home_id string, day date, activity long")


def test_band_and_levels_of_ten_days(spark):
    daily = _daily(spark, range(10, 101, 10))
    band = act.activity_bands(daily).collect()[0]
    assert (band["n_days"], band["sample_size"]) == (10, 3)
    assert (round(band["lower"], 3), round(band["upper"], 3)) == (49.107, 84.226)
    levels = [r["level"] for r in act.activity_report(daily).collect()]
    assert (levels.count("bajo"), levels.count("medio"), levels.count("alto")) == (4, 4, 2)
    draws = act.sampled_days(daily).orderBy("draw").collect()
    assert [r["activity"] for r in draws] == [30, 100, 70]


def test_few_days_are_all_medium_and_shares_still_have_three_rows(spark):
    daily = _daily(spark, [1, 5, 50, 500])
    report = act.activity_report(daily)
    assert {r["level"] for r in report.collect()} == {"medio"}
    shares = act.activity_level_shares(report).orderBy("level_rank").collect()
    assert [(r["level"], r["days"], r["pct"]) for r in shares] == [("alto", 0, 0.0), ("medio", 4, 100.0), ("bajo", 0, 0.0)]


def test_dated_log_csv_round_trip_with_differing_headers(spark, tmp_path):
    from homelens.sources.event_csv import read_event_csv, write_event_csv

    a = spark.createDataFrame(
        [("YH-00000001", 1, "2024-01-02 08:00:00", "53", "21,5 °C")],
        "home_id string, seq long, `event-time` string, `event-id` string, `marquee-text` string",
    )
    b = spark.createDataFrame(
        [("YH-00000002", 1, "07:00:00", "53.0", "2024-01-01 07:00:00")],
        "home_id string, seq long, `event-time` string, `event-id` string, `full-date` string",
    )
    write_event_csv(a, str(tmp_path / "a"))
    write_event_csv(b, str(tmp_path / "b"))
    back = read_event_csv(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    rows = {r["home_id"]: r for r in back.collect()}
    assert rows["YH-00000001"]["marquee-text"] == "21,5 °C"
    assert rows["YH-00000001"]["full-date"] is None
    assert rows["YH-00000002"]["full-date"] == "2024-01-01 07:00:00"
    assert rows["YH-00000002"]["event-id"] == "53.0"


def _xlsx(path, shared, sheet_rows, properties="", styles=None):
    import zipfile

    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    rows = "".join(f'<row r="{r}">{cells}</row>' for r, cells in sheet_rows)
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}>{properties}<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        if styles:
            z.writestr("xl/styles.xml", f"<styleSheet {ns}>{styles}</styleSheet>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{rows}</sheetData></worksheet>")


def test_workbooks_decode_on_executors_and_bad_files_are_reported(spark, tmp_path):
    from homelens.sources.workbooks import file_report, read_workbooks, wide_rows

    folder = tmp_path / "books"
    folder.mkdir()
    header = '<c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c>'
    first = '<c r="A2"><v>1.5</v></c><c r="B2" t="inlineStr"><is><t>x</t></is></c><c r="C2" t="s"><v>2</v></c>'
    second = '<c r="C3" t="b"><v>1</v></c>'
    _xlsx(folder / "power_YH-00000007.xlsx", ["fecha", "luz_cocina", "On"], [(1, header), (2, first), (3, second)])
    # Made up for the test: a workbook cut short, which cannot be decoded.
    (folder / "broken_YH-00000008.xlsx").write_bytes(b"PK\x03\x04 cut short")
    cells = read_workbooks(spark, str(folder))
    good = sorted((r["seq"], r["column"], r["value"]) for r in cells.filter("error is null").collect())
    assert good == [(1, "Unnamed: 1", "x"), (1, "fecha", "1.5"), (1, "luz_cocina", "On"), (2, "luz_cocina", "True")]
    report = {r["home_id"]: r for r in file_report(cells).collect()}
    assert report["YH-00000007"]["n_rows"] == 2 and report["YH-00000007"]["error"] is None
    wide = sorted(tuple(r)[2:] for r in wide_rows(cells, ["fecha", "luz_cocina"], {"luz_cocina": "kitchen"}).collect())
    assert wide == [(1, "1.5", "On"), (2, None, "True")]
    assert report["YH-00000008"]["error"].startswith("BadZipFile")


def test_grid_can_keep_the_newest_day(spark):
    ev = _events(spark, [("H", 1, D(2024, 1, 1, 1), 1), ("H", 2, D(2024, 1, 3, 12), 2), ("H", 3, D(2024, 1, 3, 13), 2)])
    default = {(r["interval_start"].day, r["sensor_id"]): r["n"] for r in iv.interval_summary(ev).collect()}
    kept = {(r["interval_start"].day, r["sensor_id"]): r["n"] for r in iv.interval_summary(ev, include_last_day=True).collect()}
    assert sorted({d for d, _ in default}) == [1, 2]
    assert sorted({d for d, _ in kept}) == [1, 2, 3]
    assert kept[(3, 2)] == 2 and sum(kept.values()) == 3


def test_hash_sample_has_the_permutation_size(spark):
    for totals in (range(10, 101, 10), [1, 5, 50, 500], range(1, 16)):
        daily = _daily(spark, totals)
        by_hash = act.activity_bands(daily, method="hash").collect()[0]
        exact = act.activity_bands(daily).collect()[0]
        assert by_hash["sample_size"] == exact["sample_size"]
    with pytest.raises(ValueError):
        act.sampled_days(_daily(spark, [1, 2]), method="other")


def _plain_box(values):
    v = sorted(values)
    n = len(v)

    def q(p):
        pos = min(max(n * p - 0.5, 0.0), n - 1)
        lo, hi = int(pos // 1), int(-(-pos // 1))
        return v[lo] + (v[hi] - v[lo]) * (pos - lo)

    q1, med, q3 = q(0.25), q(0.5), q(0.75)
    inside = [x for x in v if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)]
    return n, q1, med, q3, min(inside), max(inside), n - len(inside)


def test_box_statistics_split_into_value_ranges_match_a_plain_computation(spark):
    import random

    rng = random.Random(4)
    values = [round(rng.gauss(100, 15), 1) for _ in range(400)] + [5.0] * 7 + [900.0, 950.0]
    df = spark.createDataFrame([("H", "s", x) for x in values], "home_id string, sensor string, watts double")
    for buckets, range_values in ((2, 1), (5, 1), (64, 1), (64, 20), (64, 1000)):
        r = co.box_stats(df, value_buckets=buckets, range_values=range_values).collect()[0]
        got = (r["n"], r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["n_outliers"])
        expected = _plain_box(values)
        assert got[0] == expected[0] and got[-1] == expected[-1]
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[1:-1], expected[1:-1]))


def test_newest_first_ranks_split_a_busy_hour(spark):
    from homelens.operators.events import events_newest_first

    rows = [("H", i, D(2024, 1, 1, 10, i % 60, i % 7), 5, "On", None, None, D(2024, 1, 2)) for i in range(300)]
    rows += [("H", 1000 + i, D(2024, 1, 1, 9, 30), 5, "On", None, None, D(2024, 1, 2)) for i in range(5)]
    raw = spark.createDataFrame(
        rows,
        "home_id string, seq long, event_time timestamp_ntz, event_id int, marquee_text string, "
        "marquee_text_2 string, marquee_text_3 string, received_at timestamp_ntz",
    )
    expected = sorted(
        ((r[1], i + 1) for i, r in enumerate(sorted(rows, key=lambda r: (-r[2].timestamp(), r[1])))),
    )
    got = sorted((r["seq"], r["rank"]) for r in events_newest_first(raw).collect())
    assert got == expected


def test_empty_columns_include_absent_ones_and_keep_blank_strings(spark):
    from homelens.operators.events import empty_columns_per_home

    raw = spark.createDataFrame(
        [("A", 1, None, ""), ("A", 2, None, None), ("B", 1, "On", None)],
        "home_id string, seq long, marquee_text string, marquee_text_2 string",
    )
    got = {(r["home_id"], r["column_name"]) for r in empty_columns_per_home(raw, ("marquee_text", "marquee_text_2", "icon_src")).collect()}
    assert got == {("A", "marquee_text"), ("B", "marquee_text_2"), ("A", "icon_src"), ("B", "icon_src")}


def test_dataset_selection_by_label_joins_on_the_home_id_only(spark):
    from homelens.plans.catalog import select_datasets

    catalog = spark.createDataFrame(
        [("actividad", "Actividad 1", "act/YH-00000001.xlsx", "modelo_base", None),
         ("actividad", "Actividad 1", "act/YH-00000001.xlsx", "modelo_base", None),
         ("actividad", "Actividad 2", "act/yh-00000002.xlsx", "YH-00000002", None),
         ("consumo", "Consumo 1", "con/YH-00000001.xlsx", None, None)],
        "kind string, label string, path string, model_key string, as_of date",
    )
    events = spark.createDataFrame([("YH-00000001", 1), ("YH-00000001", 1), ("YH-00000001", 2), ("YH-00000002", 1)], "home_id string, seq long")
    rows = sorted(tuple(r) for r in select_datasets(catalog, events).collect())
    assert rows == [("Actividad 1", "YH-00000001", 1, None), ("Actividad 1", "YH-00000001", 2, None)]
    assert select_datasets(catalog, events, labels=["Actividad 2"]).count() == 0


def test_raw_log_rows_without_anchor_or_whole_id_are_reported(spark):
    raw = spark.createDataFrame(
        [("YH-00000001", 1, "08:00:00", "5"), ("YH-00000001", 2, "07:00:00", "5.5"),
         ("YH-00000009", 1, "08:00:00", "7.0"), ("YH-00000009", 2, "2024-01-01 06:00:00", "7")],
        "home_id string, seq long, event_time string, event_id string",
    )
    catalog = spark.createDataFrame([("log", "Registro", "logs/YH-00000001-raw.xlsx", None, dt.date(2024, 1, 10))],
                                    "kind string, label string, path string, model_key string, as_of date")
    dated, rejected = rl.date_log(raw, catalog), rl.rejected_rows(raw, catalog)
    assert sorted((r["home_id"], r["seq"], r["ts"]) for r in dated.collect()) == [
        ("YH-00000001", 1, D(2024, 1, 10, 8)), ("YH-00000009", 2, D(2024, 1, 1, 6))]
    assert sorted((r["home_id"], r["seq"], r["reason"]) for r in rejected.collect()) == [
        ("YH-00000001", 2, "bad_id"), ("YH-00000009", 1, "no_anchor")]
