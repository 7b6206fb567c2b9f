"""Parse indicator provider responses into long-format observations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    isnull,
    lit,
    posexplode_outer,
    struct,
    transform,
)

from quotemill.functions.dates import parse_iso_date, in_date_range
from quotemill.functions.documents import parse_json_object
from quotemill.functions.numbers import parse_number
from quotemill.settings import HISTORY_START
from quotemill.sources.feeds import (
    ParsedFeed,
    with_columns_evaluated_once,
    provider_message,
    with_reject_reason,
)

ERROR_FIELDS = ("error_message",)


def parse_indicator_payloads(
    payloads: DataFrame, start: date = HISTORY_START, end: date | None = None
) -> ParsedFeed:
    """Parse responses into one record per observation from ``start`` to the optional ``end``.

    Observations without a valid date or a finite value are dropped; the provider marks missing values with a
    dot. A response is rejected only if it is not a JSON object with an array of observations.
    """
    body = col("body")

    def parse_observation(fields: Column) -> Column:
        return struct(
            parse_iso_date(fields["date"]).alias("date"),
            parse_number(fields["value"]).alias("value"),
        )

    # Parse each element separately so that a malformed one does not invalidate the whole array.
    elements = parse_json_object(body, "observations: array<string>")["observations"]
    raw_observations = transform(
        elements, lambda element: from_json(element, "date string, value string")
    )
    valid_observations = F.filter(
        transform(raw_observations, parse_observation),
        lambda obs: in_date_range(obs["date"], start, end) & obs["value"].isNotNull(),
    )
    flagged = with_reject_reason(
        with_columns_evaluated_once(payloads, observations=valid_observations),
        failed=isnull("observations"),
        has_parser=lit(True),
        refusal=provider_message(body, ERROR_FIELDS),
    )
    exploded = flagged.select(
        "*", posexplode_outer("observations").alias("record_no", "observation")
    )
    outcomes = exploded.select("*", "observation.*").drop("observations", "observation")
    return ParsedFeed("indicator", "indicator_code", outcomes)
