"""Manifest of all warehouse datasets, with their sources and transformations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.countries import MatchMode, country_dimension
from tallyhouse.plans import datasets
from tallyhouse.plans.views import GULF_STATES, View, standard_views
from tallyhouse.sinks.loading import Target, in_small_tasks
from tallyhouse.sources.pdf import Decoder, decode_pages
from tallyhouse.sources.sheets import SheetLayout, sheet_table
from tallyhouse.sources.tables import Inputs

Source = Callable[[Inputs], DataFrame]

SURROGATE_KEY_COLUMN = "id"


def configure_for_sort(inputs: Inputs) -> Inputs:
    """Return inputs that are read in small partitions, for loads that sort within partitions."""
    return inputs.with_table_step(in_small_tasks)


@dataclass(frozen=True)
class Dataset:
    """A load step in a refresh: the union of all `sources` is written to `target`.

    `country` names the column used to look up `country_code`, and `match` sets the match mode.
    A `keyed` dataset gets a surrogate key, `id`, which is validated for uniqueness.
    """

    target: Target
    sources: Sequence[Source]
    country: str | None = None
    match: MatchMode = "alias"
    keyed: bool = False

    @property
    def key(self) -> str | None:
        """The primary key of the target tables: either the surrogate key or the source's own."""
        return SURROGATE_KEY_COLUMN if self.keyed else self.target.key

    def read(self, inputs: Inputs) -> DataFrame:
        return union_by_name(source(inputs) for source in self.sources)

    def read_for_load(self, inputs: Inputs) -> DataFrame:
        """Like `read`, but with partitions small enough to sort if the target is clustered."""
        return self.read(
            configure_for_sort(inputs) if self.target.cluster_by else inputs
        )


@dataclass(frozen=True)
class Manifest:
    """A refresh plan, built in order: small reference tables (`lists`), `datasets`, then `views`.

    The SQL files in `scripts` run sequentially afterwards.
    """

    lists: Sequence[Dataset]
    datasets: Sequence[Dataset]
    views: Sequence[View]
    scripts: Sequence[str | Path] = ()

    def dataset(self, name: str) -> Dataset:
        """Return the reference table or dataset with the given target name."""
        return {
            dataset.target.name: dataset for dataset in (*self.lists, *self.datasets)
        }[name]


def from_table(
    name: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Source:
    return lambda inputs: transform(inputs[name]) if transform else inputs[name]


def from_files(name: str, decode: Callable[[DataFrame], DataFrame]) -> Source:
    return lambda inputs: decode(inputs.files(name))


def from_sheets(layout: SheetLayout) -> Source:
    return from_files("sheet_payloads", lambda payloads: sheet_table(payloads, layout))


def standard_manifest(
    countries: Sequence[str] = GULF_STATES,
    unpacked: bool = True,
    decoder: Decoder = decode_pages,
) -> Manifest:
    """Build the manifest of all datasets, with regional views for the given `countries`.

    Incidents and yearly statistics are read from workbooks and, if `unpacked` is true, also from
    pre-extracted tables. `decoder` reads the PDF reports.
    """
    incidents = [from_files("workbooks", datasets.checked_incident_workbooks)]
    statistics = [from_files("workbooks", datasets.checked_statistics_workbooks)]
    if unpacked:
        incidents.insert(0, from_table("incidents", datasets.checked_incidents))
        statistics.insert(0, from_table("crime_stats", datasets.dated_statistics))
    parse_rankings = partial(datasets.checked_report_rankings, decoder=decoder)
    rankings = [from_files("report_files", parse_rankings)]
    feed = [from_files("feed_responses", datasets.checked_feed)]
    cubes = [from_files("cube_blocks", datasets.storable_cubes)]
    return Manifest(
        lists=(
            Dataset(datasets.COUNTRIES, [from_table("countries", country_dimension)]),
            Dataset(
                datasets.COUNTRY_ALIASES, [from_table("country_aliases")], keyed=True
            ),
            Dataset(datasets.MART_INDICATORS, [from_table("mart_indicators")]),
        ),
        datasets=(
            Dataset(datasets.INCIDENTS, incidents, country="country_txt", keyed=True),
            Dataset(datasets.CUBES, cubes, country="country", keyed=True),
            Dataset(datasets.FEED, feed, country="country", match="name", keyed=True),
            Dataset(datasets.RANKINGS, rankings, country="country", keyed=True),
            Dataset(datasets.STATISTICS, statistics, keyed=True),
            Dataset(datasets.EARTHQUAKES, [datasets.checked_quakes]),
            Dataset(datasets.ACRONYMS, [from_sheets(datasets.ACRONYM_LAYOUT)]),
            Dataset(datasets.PROJECT_ASSETS, [from_sheets(datasets.ASSET_LAYOUT)]),
        ),
        views=standard_views(countries),
    )
