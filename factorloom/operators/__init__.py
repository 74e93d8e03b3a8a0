"""DataFrame transformations that can be chained with `DataFrame.transform`.

Every operator is designed around two facts about group sizes. Once deliveries are deduplicated by a
partial aggregate, a ticker, a book or an index has at most one row per calendar day, so a window
partitioned by one of them is bounded regardless of table size. Groups keyed by run, date or class
are unbounded, so they are only ever aggregated, or sorted through `ordering`.
"""
