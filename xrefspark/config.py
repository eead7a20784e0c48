"""Settings of one load.

Operators never read the clock or the environment; everything that varies
between runs is a field of :class:`LoadConfig`.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass, replace

# Fixed wording of the three discrepancy rules, by rule number.
RULE_MESSAGES = {
    1: "EntrezGene ID not associated with a marker",
    2: "EntrezGene ID associated with multiple markers",
    3: "EntrezGene ID associated with a marker that has multiple EG associations",
}


@dataclass(frozen=True)
class LoadConfig:
    """Names, dates and limits of a load.

    The four names are resolved against the lookup tables by exact match
    (case and spaces matter); each must sit on exactly one lookup row.
    """

    source_namespace: str = "Entrez Gene"
    target_namespace: str = "GEO"
    object_type: str = "Marker"
    load_user: str = "profile link load"
    load_date: datetime.date = datetime.date(2026, 4, 1)
    report_stamp: str = "2026-04-01 00:00:00"
    report_title: str = "GEO Discrepancy Report"
    id_heading: str = "EntrezGene ID"
    message_heading: str = "Discrepancy"
    organism: str = "Mus musculus"
    max_feed_ids: int | None = None

    def message(self, rule: int) -> str:
        return RULE_MESSAGES[rule]


DEFAULT_CONFIG = LoadConfig()

#: The search service answers with 100,000 IDs at most. Jobs that stand in for a search
#: keep that limit; everything else takes all IDs.
SEARCH_CONFIG = replace(DEFAULT_CONFIG, max_feed_ids=100_000)
