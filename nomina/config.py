"""Source registry: which national source feeds which table, place and rules."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Place:
    iso_alpha2: str
    subdivision: str | None


# Forename sources, in the order reports list them.
FORENAME_SOURCES = ("ssa", "ons", "wales", "nrs", "nisra", "cso_boys", "cso_girls")
# Surname sources, in the order reports list them.
SURNAME_SOURCES = ("census", "england", "nrs_surnames", "cso_surnames", "ni", "wales_surnames")
ALL_SOURCES = FORENAME_SOURCES + SURNAME_SOURCES

# Forename sources whose counts may be suppressed (blank) and whose years must be four digits.
LENIENT_FORENAME_SOURCES = ("cso_boys", "cso_girls")

# Where each source's rows live: ISO 3166-1 alpha-2 code and optional subdivision code.
SOURCE_PLACES = {
    "ssa": Place("US", None),
    "ons": Place("GB", "GB-ENG"),
    "wales": Place("GB", "GB-WLS"),
    "nrs": Place("GB", "GB-SCT"),
    "nisra": Place("GB", "GB-NIR"),
    "cso_boys": Place("IE", None),
    "cso_girls": Place("IE", None),
    "census": Place("US", None),
    "england": Place("GB", "GB-ENG"),
    "nrs_surnames": Place("GB", "GB-SCT"),
    "cso_surnames": Place("IE", None),
    "ni": Place("GB", "GB-NIR"),
    "wales_surnames": Place("GB", "GB-WLS"),
}

# Label written to the staged `source` column; both Irish forename feeds are one source.
STAGED_SOURCE_LABEL = {"cso_boys": "cso", "cso_girls": "cso"}

# Name of the quarantine table of each source (source_table column of rejected rows).
SOURCE_TABLE = {
    "ssa": "ssa_forenames",
    "ons": "ons_forenames",
    "wales": "wales_forenames",
    "nrs": "nrs_forenames",
    "nisra": "nisra_forenames",
    "cso_boys": "cso_forenames_boys",
    "cso_girls": "cso_forenames_girls",
    "census": "census_surnames",
    "england": "england_surnames",
    "nrs_surnames": "nrs_surnames",
    "cso_surnames": "cso_surnames",
    "ni": "ni_surnames",
    "wales_surnames": "wales_surnames",
}

# Largest share (percent) of rejected rows a file may have and still pass the gate.
DEFAULT_GATE_THRESHOLD = 5
GATE_THRESHOLDS = {"ssa": 1, "cso_surnames": 10}

# Publishing floor for forenames; surnames have none.
MIN_FORENAME_YEAR = 1975

# Fixed years of surname snapshots.
ENGLAND_SURNAME_YEAR = 2014
CENSUS_SURNAME_YEAR = 2010
WALES_SURNAME_YEAR = 2002

# Default evaluation date for presence-only surnames, freshness and year bounds.
DEFAULT_AS_OF = "2027-01-01"

# Freshness limits for raw tables, in hours.
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 72

# Store tiers a landed file moves through.
TIERS = ("raw", "archived", "converted", "validated", "done", "rejected")
STATUS_TIERS = ("archived", "converted", "validated", "done", "rejected")

# Dimension seeds used when a dimension table is missing or empty.
GENDER_SEED = ((1, "F", "Female"), (2, "M", "Male"))
COUNTRY_SEED = (
    (1, "United States", "US", "USA", None, 340_100_000),
    (2, "England", "GB", "GBR", "GB-ENG", 58_620_000),
    (3, "Wales", "GB", "GBR", "GB-WLS", 3_190_000),
    (4, "Scotland", "GB", "GBR", "GB-SCT", 5_550_000),
    (5, "Northern Ireland", "GB", "GBR", "GB-NIR", 1_930_000),
    (6, "Ireland", "IE", "IRL", None, 5_380_000),
)


def gate_threshold(source_id: str) -> int:
    return GATE_THRESHOLDS.get(source_id, DEFAULT_GATE_THRESHOLD)
