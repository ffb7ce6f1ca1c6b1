"""Aggregates that can be computed directly over rows or rolled up from partial aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, lit, try_divide

from bookvalue.functions.numeric import ColumnOrName, to_cents, or_zero, safe_divide


class Totals:
    """Builds aggregate expressions directly over rows. Sums and means of empty input are 0."""

    def sum(self, value: Column) -> Column:
        return or_zero(F.sum(value))

    def min(self, value: Column) -> Column:
        return F.min(value)

    def max(self, value: Column) -> Column:
        return F.max(value)

    def covariance(self, x: Column, y: Column) -> Column:
        """Return the population covariance of two columns, which must not contain nulls."""
        return covar_pop(x, y)

    def count(self, condition: Column | None = None) -> Column:
        return self.sum(lit(1) if condition is None else condition.cast("int"))

    def mean(self, value: Column) -> Column:
        return safe_divide(self.sum(value), self.count())

    def money(self, amount: ColumnOrName) -> Column:
        """Return the exact sum of amounts that are rounded to cents."""
        return self.sum(to_cents(amount)) / 100


class RolledUpTotals(Totals):
    """Builds the same aggregates as :class:`Totals` over groups pre-aggregated with :meth:`partials`."""

    def __init__(self) -> None:
        self._partials: dict[str, tuple[str, Column]] = {}

    def partials(self) -> list[Column]:
        """Return the per-group partial aggregates required by the expressions built so far."""
        return [aggregate.alias(name) for name, aggregate in self._partials.values()]

    def sum(self, value: Column) -> Column:
        return super().sum(self._of_group(F.sum(value)))

    def min(self, value: Column) -> Column:
        return F.min(self._of_group(F.min(value)))

    def max(self, value: Column) -> Column:
        return F.max(self._of_group(F.max(value)))

    def covariance(self, x: Column, y: Column) -> Column:
        """Return the mean within-group covariance plus the covariance of the group means."""
        group_size = self._of_group(F.sum(lit(1)))
        group_covariance = self._of_group(covar_pop(x, y))
        mean_x, mean_y = (self._of_group(F.sum(value)) / group_size for value in (x, y))

        def weighted_mean(value: Column) -> Column:
            return try_divide(F.sum(group_size * value), F.sum(group_size))

        return weighted_mean(group_covariance) + (
            weighted_mean(mean_x * mean_y)
            - weighted_mean(mean_x) * weighted_mean(mean_y)
        )

    def _of_group(self, aggregate: Column) -> Column:
        new_entry = (f"_partial_{len(self._partials)}", aggregate)
        return col(self._partials.setdefault(repr(aggregate), new_entry)[0])
