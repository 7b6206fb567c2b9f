"""Shared helpers for provider feeds. Every response is either parsed or rejected with a reason, never both."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    schema_of_variant,
    struct,
    substring,
    when,
)

from quotemill.functions.documents import parse_json_object, let
from quotemill.session import materialize_as_parquet

# Maximum length of the body excerpt in a reject message. The full body stays in the payload table.
EXCERPT_LENGTH = 160


@dataclass(frozen=True)
class ParsedFeed:
    """Parse results for a feed, exposing both records and rejects without parsing twice.

    Attributes:
        feed: Feed name used in the quarantine table.
        entity: Name of the column that identifies the requested entity.
        outcomes: One row per record, with a zero-based ``record_no``, and one row with a null ``record_no`` for
            each response without records. ``reason`` and ``message`` are set if the response was rejected.
    """

    feed: str
    entity: str
    outcomes: DataFrame

    @property
    def records(self) -> DataFrame:
        """The parsed records, including the columns of their source response."""
        return self.outcomes.filter("record_no IS NOT NULL").drop(
            "record_no", "reason", "message"
        )

    @property
    def accepted(self) -> DataFrame:
        """One row per successfully parsed response, including those with no records."""
        first_rows = self.outcomes.filter(
            "reason IS NULL AND coalesce(record_no, 0) = 0"
        )
        return first_rows.select("payload_id", self.entity, "source", "collected_at")

    @property
    def rejects(self) -> DataFrame:
        """One row per rejected response, in the quarantine schema."""
        return select_rejects(self.outcomes, self.feed, self.entity)

    def materialized(self) -> ParsedFeed:
        """Return a copy with the parse results eagerly materialized to shared storage."""
        return replace(self, outcomes=materialize_as_parquet(self.outcomes))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing Catalyst from inlining them into every downstream filter."""
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def provider_message(body: Column, fields: Sequence[str]) -> Column:
    """Extract the provider's error message: the first non-empty string in the given fields of a JSON object."""

    def get_first_non_empty_string(document: Column) -> Column:
        values = F.filter(
            array(*(document[name] for name in fields)),
            lambda value: (schema_of_variant(value) == "STRING")
            & (value.cast("string") != ""),
        )
        return get(values, 0).cast("string")

    return let(
        parse_json_object(body, ", ".join(f"`{name}`: variant" for name in fields)),
        get_first_non_empty_string,
    )


def with_reject_reason(
    payloads: DataFrame,
    failed: Column,
    has_parser: Column,
    refusal: Column | None = None,
) -> DataFrame:
    """Replace ``body`` with ``reason`` and ``message``, which are both null unless ``failed`` is true.

    ``refusal`` is the provider's error message, if the feed supplies one. It is only evaluated for failed responses.
    """
    refusal = lit(None).cast("string") if refusal is None else refusal
    reason = (
        when(~has_parser, "unknown_format")
        .when(expr("body IS NULL OR body = ''"), "empty_body")
        .when(refusal.isNotNull(), "provider_message")
        .otherwise("malformed")
    )
    message = coalesce(refusal, substring("body", 1, EXCERPT_LENGTH))
    return payloads.withColumns(
        {"reason": when(failed, reason), "message": when(failed, message)}
    ).drop("body")


def select_rejects(parsed: DataFrame, feed: str, entity_col: str) -> DataFrame:
    """Return the rows that have a reject reason, in the quarantine schema."""
    return parsed.filter("reason IS NOT NULL").select(
        lit(feed).alias("feed"),
        "payload_id",
        col(entity_col).alias("entity"),
        "reason",
        "message",
        "source",
    )
