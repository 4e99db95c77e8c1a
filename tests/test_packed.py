import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.external import BatchedRoutine, map_text
from tallyhouse.plans.packed import codes, jobs, sql
from tallyhouse.plans.packed.routines import normalise_text, with_address_parts
from tallyhouse.sources.literals import create_small_df
from tallyhouse.sources.tables import SCHEMAS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    job_name,
    get_physical_plan,
    run_sql,
)

NATIVE_JOBS = [
    (jobs.parse_packed_txns, sql.PARSE_PACKED_TXNS),
    (jobs.parse_variable_fields, sql.PARSE_VARIABLE_FIELDS),
    (jobs.parse_pattern_fields, sql.PARSE_PATTERN_FIELDS),
    (jobs.parse_dependent_fields, sql.PARSE_DEPENDENT_FIELDS),
    (jobs.parse_with_lookup, sql.PARSE_WITH_LOOKUP),
    (jobs.packed_reject_report, sql.PACKED_REJECT_REPORT),
    (jobs.customer_net_effect, sql.CUSTOMER_NET_EFFECT),
]


@pytest.mark.parametrize(("job", "expected"), NATIVE_JOBS, ids=job_name)
def test_job_matches_sql_without_python_udfs(spark, any_dir, job, expected):
    result_df = job(spark, any_dir)
    assert "Python" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, expected, any_dir)


def test_small_code_lookup_avoids_shuffle(spark, odd_dir):
    result_df = jobs.parse_with_lookup(spark, odd_dir)
    assert ") Exchange" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, sql.PARSE_WITH_LOOKUP, odd_dir)


def test_long_description_is_fully_parsed(spark):
    description = "HOLD-A-200" + "-SHIP-1" * 50_000 + "-PCT-10-QTY-3"
    df = create_small_df(
        spark, [("t", "c", description)], SCHEMAS["packed_txns"]
    ).repartition(1)
    code_rows = [("SHIP", "amount", 1), ("PCT", "percent", -1)]
    codes_df = create_small_df(spark, code_rows, SCHEMAS["txn_codes"])
    assert codes.extract_tagged_values(df).first().quantity == 3
    assert (
        codes.parse_adjustments(df, codes_df).groupBy().sum("adjustment").first()[0]
        == 50_000 - 20
    )


def test_rejects_match_rows_with_null_net_effect(spark, odd_dir, warehouse):
    jobs.packed_reject_report(spark, odd_dir, warehouse.root)
    rejected_df = warehouse.read("rejected_txns").drop("status")
    expected_df = jobs.parse_packed_txns(spark, odd_dir).filter("net_effect IS NULL")
    assert_same_rows(
        rejected_df.collect(), expected_df.select(*rejected_df.columns).collect()
    )


def test_notes_match_row_by_row_normalisation(spark, any_dir):
    expected = []
    for txn_id, _, text in run_sql("FROM packed_txns", any_dir).fetchall():
        _, separator, note = (text or "").partition("-NOTE-")
        if separator:
            clean_note = re.sub(
                r"\s+", " ", unicodedata.normalize("NFKC", note).casefold()
            ).strip()
            expected.append((txn_id, note, clean_note, clean_note != note))
    assert_same_rows(jobs.parse_notes_external(spark, any_dir).collect(), expected)


def test_equivalent_spellings_normalise_to_same_text():
    assert (
        normalise_text(" Ｇröße \n café")
        == normalise_text("GRÖSSE café")
        == "grösse café"
    )


def test_jobs_accept_custom_routines(spark, odd_dir):
    notes = jobs.parse_notes_external(
        spark, odd_dir, routine=lambda note: note[::-1]
    ).collect()
    assert notes
    assert all(row.clean_note == row.note[::-1] for row in notes)
    parsed_df = jobs.parse_addresses_external(
        spark, odd_dir, parser=lambda text: {"town": text}
    )
    assert {(row.town == row.address, row.street) for row in parsed_df.collect()} == {
        (True, None)
    }


# These addresses are synthetic.
@pytest.mark.parametrize(
    ("text", "parts"),
    [
        (
            "12 Old Mill Ln., Upper-Eastby Q101",
            ("12", "Old Mill Ln.", "Upper-Eastby", "Q101"),
        ),
        ("Tarn Row 7-9 Q3 Wick Bay", ("7-9", "Tarn Row", "Wick Bay", "Q3")),
        ("flat 4/28 côte rise  zone_2-", ("4/28", "côte rise", "zone_2", None)),
        ("Wick Bay; locker 12", ("locker 12", None, "Wick Bay", None)),
        ("10 Elm Court, Ostmere Q101", ("10", "Elm Court", "Ostmere", "Q101")),
        ("12 Mill Lane, Ostmere, Q101", ("12", "Mill Lane", "Ostmere", "Q101")),
        ("12 Mill Lane Q101", ("12", "Mill Lane", None, "Q101")),
        ("3b The Shambles, Ostmere", ("3b", "The Shambles", "Ostmere", None)),
        ("ask at the till", (None, None, None, None)),
    ],
)
def test_parses_address_formats(spark, text, parts):
    assert (
        with_address_parts(spark.range(1), F.lit(text)).select("parts.*").first()
        == parts
    )


def test_very_long_addresses_are_fully_parsed_without_python_udfs(spark):
    texts = [
        "1 " + "a way " * 400_000 + ",;",
        "1 a" + " q1" * 800_000 + "x",
        "way " * 600_000,
    ]
    parsed_df = with_address_parts(
        create_small_df(spark, zip(texts), "text string"), F.col("text")
    )
    assert "Python" not in get_physical_plan(parsed_df)
    assert parsed_df.select(F.length("parts.street")).collect() == [
        (2_399_999,),
        (5,),
        (None,),
    ]


def test_batched_routine_is_initialised_once_per_task_and_receives_batches(
    spark, configure
):
    def load_routine():
        calls = []
        return lambda batch: calls.append(batch) or [
            f"{len(calls)}: {len(batch)}"
        ] * len(batch)

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    df = spark.range(0, 5, numPartitions=1).select(
        F.col("id").cast("string").alias("text")
    )
    results = df.select(map_text(F.col("text"), BatchedRoutine(load_routine))).collect()
    assert [result for (result,) in results] == ["1: 3"] * 3 + ["2: 2"] * 2


def test_parsing_sample_addresses_preserves_tokens(spark, sample_dir):
    rows = jobs.parse_addresses_external(spark, sample_dir).collect()
    expected = run_sql(
        f"SELECT txn_id, address FROM ({sql.PARSE_DEPENDENT_FIELDS})", sample_dir
    )
    assert_same_rows(
        [row[:2] for row in rows], [r for r in expected.fetchall() if r[1] is not None]
    )
    for row in rows:
        parts = " ".join(
            part for part in (row.house, row.street, row.town, row.zone) if part
        )
        tokens = [token for token in re.findall(r"\w+", row.address) if token != "flat"]
        assert row.parsed
        assert sorted(re.findall(r"\w+", parts)) == sorted(tokens)
