"""DataFrame transformations.

Most take one of the following DataFrames, each with at most one row per entity and calendar day. Window partitions
by entity therefore stay small regardless of the size or skew of the raw data.

* *bars*: ``ticker``, ``full_date`` and the fact table's prices and volume.
* *prices*: ``ticker``, ``full_date`` and ``price`` (the adjusted close, falling back to the close).
* *returns*: prices with ``daily_return``.
* *observations*: ``indicator_code``, ``full_date`` and ``value``.

*symbols* and *indicators* are the two entity dimensions.
"""
