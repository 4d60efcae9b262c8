import random
import unicodedata
from collections import Counter

import pytest

from tallyhouse.operators.countries import CountryCodes
from tallyhouse.operators.spelling import join_by_edit_distance
from tallyhouse.plans import aliases, enrichment_sql
from tests.helpers import assert_rows, countries, frame, write_incidents, write_inputs


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def folded(name: str) -> str:
    unaccented = "".join(
        c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c)
    )
    return " ".join(unaccented.lower().split())


@pytest.fixture(scope="module")
def suggestions(duck) -> list[tuple]:
    """Return expected suggestions for the sample tables by comparing every name to every alias."""
    codes = dict(
        duck.sql(
            f"SELECT alias, min(iso3) FROM ({enrichment_sql.LOOKUP}) GROUP BY 1"
        ).fetchall()
    )
    country_names = duck.sql(
        "SELECT country_txt FROM incidents UNION ALL SELECT country FROM crime_stats"
    )
    candidates = {alias: folded(alias) for alias, code in codes.items() if code}
    rows = []
    for (name,), row_count in Counter(country_names.fetchall()).items():
        if name is not None and name not in codes:
            normalized = folded(name)
            distance, alias = min(
                (edit_distance(normalized, text), a) for a, text in candidates.items()
            )
            best_match = (
                (alias, codes[alias], distance) if distance <= 2 else (None, None, None)
            )
            rows.append((name, row_count, *best_match))
    return rows


def test_edit_distance_join_matches_brute_force(spark):
    rng = random.Random(2)
    texts = {"".join(rng.choices("ab𝒸", k=rng.randrange(9))) for _ in range(200)}
    names_df = frame(spark, "name string", zip(texts))
    known_df = frame(spark, "known string", zip(texts))
    expected = [
        (a, b, d) for a in texts for b in texts if (d := edit_distance(a, b)) <= 2
    ]
    assert_rows(
        join_by_edit_distance(names_df, "name", known_df, "known", 2).distinct(),
        expected,
    )


def test_suggests_nearest_aliases(spark, data_dir, suggestions):
    assert_rows(aliases.alias_suggestions(spark, data_dir), suggestions)


def test_suggestions_break_ties_lexicographically_and_skip_aliases_without_codes(
    spark, tmp_path
):
    known_countries = countries(Iran="IRN", Iraq="IRQ", Atlantis=None)
    write_inputs(
        tmp_path, countries=known_countries, country_aliases=[], crime_stats=[]
    )
    names = [" ÍRAQ\t", "Ira", "Ira", "I", "Atlantis", "Atlantiss", "Iran", None]
    data_dir = write_incidents(tmp_path, ({"country_txt": name} for name in names))
    expected = [
        (" ÍRAQ\t", 1, "Iraq", "IRQ", 0),
        ("Ira", 2, "Iran", "IRN", 1),
        ("I", 1, None, None, None),
        ("Atlantiss", 1, None, None, None),
    ]
    assert_rows(aliases.alias_suggestions(spark, data_dir), expected)


def test_alias_recode_backfills_codes_for_accepted_aliases(
    spark, data_dir, duck, suggestions
):
    accepted = {
        name: code for name, _, _, code, distance in suggestions if distance == 0
    }
    incident_counts = duck.sql(f"""
        SELECT country_txt, count(*), country_code
        FROM ({enrichment_sql.ENRICH_INCIDENTS}) GROUP BY ALL
    """)
    expected = [
        (name, n, code, code or accepted.get(name))
        for name, n, code in incident_counts.fetchall()
    ]
    assert_rows(aliases.alias_recode(spark, data_dir), expected)


def test_accept_suggestions_is_idempotent_and_preserves_already_coded_rows(
    spark, warehouse
):
    countries_table, aliases_table, incidents_table = (
        f"external_data.{name}"
        for name in ("countries", "country_aliases", "incidents")
    )
    rows = [("Oman", "SET", 1), ("oman", None, 2), ("oman", None, 2), (None, None, 3)]
    warehouse.replace(
        countries_table, spark.sql("SELECT 1 id, 'OM' iso, 'Oman' name, 'OMN' iso3")
    )
    warehouse.replace(
        aliases_table, spark.sql("SELECT 'Gone' canonical_name, 'X' alias_name, 7L id")
    )
    warehouse.replace(
        incidents_table,
        frame(spark, "country_txt string, country_code string, n int", rows),
    )
    suggestion_df = spark.sql(
        "SELECT 'oman' country, 'Oman' suggested_alias, 'OMN' suggested_code"
    )

    files_per_run = []
    for _ in range(2):
        aliases.accept_suggestions(warehouse, suggestion_df)
        assert_rows(
            warehouse.read(incidents_table),
            [rows[0], *[("oman", "OMN", 2)] * 2, rows[3]],
        )
        lookup_df = CountryCodes(
            warehouse.read(countries_table), warehouse.read(aliases_table)
        ).lookup
        assert_rows(
            lookup_df.select("alias", "iso3"),
            [("Oman", "OMN"), ("oman", "OMN"), ("X", None)],
        )
        files_per_run.append(set(warehouse.read(incidents_table).inputFiles()))
    assert files_per_run[0] & files_per_run[1]
