"""Persistent table of current articles, updated incrementally by merging revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from rxlattice import schemas
from rxlattice.operators import revisions as rules
from rxlattice.scratch import materialize
from rxlattice.sources.keyed_table import KeyedTable

_STATE_SCHEMA = f"{schemas.PUBLICATION_SCHEMA}, revised_at TIMESTAMP_NTZ, revision_no BIGINT, withdrawn BOOLEAN"
_REJECTED_SCHEMA = f"{schemas.TABLE_SCHEMAS['pubmed_revisions']}, reason STRING"


class ArticleStore:
    """Stores one row per article id, along with the latest revision applied to it.

    Withdrawn articles are kept as tombstones so that an older, late-arriving correction cannot
    restore them. Merges are therefore idempotent and order-independent. Ids are hashed into
    ``n_buckets`` buckets, and a merge reads and compacts only the affected ones.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int = 16) -> None:
        self.states = KeyedTable(
            spark, f"{path}/articles", _STATE_SCHEMA, ["id"], n_buckets=n_buckets
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", _REJECTED_SCHEMA, ["revision_no"]
        )

    def initialize(self, articles: DataFrame) -> None:
        """Initialize the table from cleaned articles, keeping the last input line for each id."""
        self.states.replace(rules.initial_states(articles))

    def merge(self, revisions: DataFrame) -> None:
        """Upsert raw revisions that are newer than the stored state and quarantine invalid ones."""
        self.quarantine.upsert(rules.invalid_revisions(revisions))
        version = struct(*rules.REVISION_ORDER)
        incoming = materialize(rules.latest_states(rules.valid_revisions(revisions)))
        stored = self.states.read_around(incoming).filter("revision_no IS NOT NULL")
        joined = incoming.join(
            stored.select("id", version.alias("stored")), "id", "left"
        )
        self.states.upsert(
            joined.filter(col("stored").isNull() | (version > col("stored")))
        )

    def current(self) -> DataFrame:
        """Return the articles that are not withdrawn; ``revision_no`` is null if never revised."""
        articles = self.states.read().filter("NOT withdrawn")
        return articles.select(*schemas.PUBLICATION_FIELDS, "revision_no")
