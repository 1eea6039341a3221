"""Price bands as pairs of columns: geometry, repair, calibration and metrics."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandcast.schema import PRICES

# Padding that keeps ratios and overlaps defined for zero-width bands.
EPSILON = 1e-6
# Minimum lower bound and minimum width of a published band.
MIN_PRICE = 0.01
MIN_WIDTH = 0.01


@dataclass(frozen=True)
class Band:
    """An interval with lower and upper bounds. Derived values are null if either bound is null."""

    low: Column
    high: Column

    @classmethod
    def of(cls, names: tuple[str, str] = PRICES) -> "Band":
        """Create a band from two column names, defaulting to the observed price columns."""
        return cls(F.col(names[0]), F.col(names[1]))

    def named(self, names: tuple[str, str] = PRICES) -> dict[str, Column]:
        """Map the given column names to the bounds, for use with ``withColumns``."""
        return {names[0]: self.low, names[1]: self.high}

    @property
    def complete(self) -> Column:
        return self.low.isNotNull() & self.high.isNotNull()

    @property
    def crossed(self) -> Column:
        return self.low > self.high

    @property
    def mid(self) -> Column:
        return (self.low + self.high) / 2

    @property
    def width(self) -> Column:
        return self.high - self.low

    def relative(self, width: Column) -> Column:
        """Return ``width`` as a fraction of this band's midpoint."""
        return F.try_divide(width, self.mid + EPSILON)

    def repaired(self) -> "Band":
        """Return the nearest valid band. If bounds cross, clamp low to high instead of swapping."""
        return self._valid(F.least(self.low, self.high), self.high)

    def calibrated(self, shift_pct: Column | int, width_pct: Column | int) -> "Band":
        """Shift the midpoint by ``shift_pct`` percent and scale the width to ``width_pct``."""
        centre = self.mid * (1 + shift_pct / 100)
        half_width = self.width * (width_pct / 200)
        return self._valid(centre - half_width, centre + half_width)

    def iou(self, other: "Band", epsilon: float = EPSILON) -> Column:
        """Compute intersection over union, with both bands padded by ``epsilon`` on each side."""
        left = Band(self.low - epsilon, self.high + epsilon)
        right = Band(other.low - epsilon, other.high + epsilon)
        intersection = Band(
            F.greatest(left.low, right.low), F.least(left.high, right.high)
        )
        overlap = F.greatest(intersection.width, F.lit(0.0))
        union = F.greatest(left.width + right.width - overlap, F.lit(epsilon))
        return F.when(self.complete & other.complete, overlap / union)

    def iou_summary(self, other: "Band") -> list[Column]:
        """Return ``n_scored`` and ``mean_iou`` aggregates over rows with four non-null bounds."""
        iou = self.iou(other)
        return [F.count(iou).alias("n_scored"), F.avg(iou).alias("mean_iou")]

    def _valid(self, low: Column, high: Column) -> "Band":
        low = F.greatest(low, F.lit(MIN_PRICE))
        high = F.greatest(high, low + MIN_WIDTH)
        # ``greatest`` skips nulls and would fill in a missing bound, so propagate nulls explicitly.
        return Band(F.when(self.complete, low), F.when(self.complete, high))


def pinball_loss(actual: Column, predicted: Column, quantile: float) -> Column:
    """Compute the pinball loss for the given quantile."""
    error = actual - predicted
    return F.greatest(error * quantile, error * (quantile - 1))
