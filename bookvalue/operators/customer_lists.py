"""Top-N customer lists from the book: retention priorities and search results."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, desc, lit, when

from bookvalue.functions.numeric import finite_or_null, or_zero
from bookvalue.functions.text import contains_text
from bookvalue.operators.facets import FACETS, match_views
from bookvalue.operators.ordering import top_n_per_group
from bookvalue.operators.panels import customer_value

# Inclusive lower bounds for classifying a customer as high value or high churn risk.
HIGH_VALUE_THRESHOLD = 2000.0
HIGH_CHURN_THRESHOLD = 0.5

_PRIORITY_COLUMNS = (
    "priority",
    "customer_id",
    "clv",
    "churn_probability",
    "credit_tier",
    "products_number",
    "active_member",
)


@dataclass(frozen=True)
class SearchQuery:
    """Search text and sort options for a list."""

    text: str = ""
    sort_by: str = "customer_id"
    descending: bool = False

    def matches(self, *columns: str) -> Column:
        """Return whether any of the columns contains the text. Empty text matches every row."""
        condition = lit(not self.text)
        for column in columns:
            condition = condition | contains_text(column, self.text)
        return condition

    def order(self, df: DataFrame) -> Column:
        """Return the sort expression, with Unicode collation (a, A, b, B) and nulls last."""
        dtypes = dict(df.dtypes)
        if self.sort_by not in dtypes:
            raise ValueError(f"there is no column {self.sort_by!r} to sort by")
        sort_key = col(self.sort_by)
        if dtypes[self.sort_by] == "string":
            sort_key = collate(sort_key, "UNICODE")
        return (
            sort_key.desc_nulls_last() if self.descending else sort_key.asc_nulls_last()
        )


def _top_by_clv(df: DataFrame, length: int, by: tuple[str, ...] = ()) -> DataFrame:
    return top_n_per_group(
        df, [desc("clv"), "customer_id"], length, by, name="priority"
    )


def _filter_high_churn(book: DataFrame) -> DataFrame:
    return book.filter(col("churn_probability") >= HIGH_CHURN_THRESHOLD).withColumn(
        "clv", customer_value()
    )


def priority_list(book: DataFrame, length: int = 10) -> DataFrame:
    """Return the highest-CLV customers among those with high churn risk."""
    return _top_by_clv(_filter_high_churn(book), length).select(*_PRIORITY_COLUMNS)


def priority_lists(book: DataFrame, views: DataFrame, length: int = 10) -> DataFrame:
    """Return the :func:`priority_list` for every saved view.

    A view is a union of facet combinations, so only the top rows of each combination can appear
    in a list, and only those are joined to the views.
    """
    candidates = _top_by_clv(_filter_high_churn(book), length, by=FACETS)
    top_per_view = _top_by_clv(match_views(candidates, views), length, by=("view_id",))
    return top_per_view.select("view_id", *_PRIORITY_COLUMNS)


def explore(
    book: DataFrame, search: SearchQuery = SearchQuery(), page_size: int = 100
) -> DataFrame:
    """Return the first page of customers whose id contains the search text.

    ``matches`` holds the total match count. The page can be sorted by ``clv`` or by any column of
    the book. A missing balance, tenure or number of products is sorted and returned as 0.
    """
    results = _search_book(book, search)
    page = top_n_per_group(results, [search.order(results), "customer_id"], page_size)
    return page.select(
        *_page_columns(), results.agg(count("*")).scalar().alias("matches")
    )


def explore_views(
    book: DataFrame,
    views: DataFrame,
    search: SearchQuery = SearchQuery(),
    page_size: int = 100,
) -> DataFrame:
    """Return the :func:`explore` result for each saved view.

    As in :func:`priority_lists`, only each facet combination's first page and row count are
    joined to the views.
    """
    results = _search_book(book, search)
    order_by = [search.order(results), "customer_id"]
    candidates = top_n_per_group(results, order_by, page_size, by=FACETS)
    pages = top_n_per_group(
        match_views(candidates, views), order_by, page_size, by=["view_id"]
    )
    facet_counts = match_views(results.groupBy(*FACETS).count(), views)
    match_counts = facet_counts.groupBy("view_id").agg(F.sum("count").alias("matches"))
    return pages.join(match_counts, "view_id").select(
        "view_id", *_page_columns(), "matches"
    )


def _search_book(book: DataFrame, search: SearchQuery) -> DataFrame:
    zero_filled = {name: or_zero(name) for name in ("tenure", "products_number")}
    return book.filter(search.matches("customer_id")).withColumns(
        {
            "clv": customer_value(),
            "balance": or_zero(finite_or_null("balance")),
            **zero_filled,
        }
    )


def _page_columns() -> list[Column | str]:
    clv = col("clv")
    value_class = (
        when(clv >= HIGH_VALUE_THRESHOLD, "premium")
        .when(clv >= 0, "positive")
        .otherwise("negative")
    )
    return [
        "position",
        "customer_id",
        "clv",
        value_class.alias("value_class"),
        "churn_probability",
        (col("churn_probability") >= HIGH_CHURN_THRESHOLD).alias("churn_high"),
        "balance",
        "credit_tier",
        "tenure",
        "products_number",
        col("active_member").eqNullSafe(1).alias("active"),
    ]
