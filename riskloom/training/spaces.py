"""Hyperparameter search spaces. Trials are sampled in the unit hypercube and decoded into parameter values."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar


@dataclass(frozen=True)
class FloatRange:
    """A float from ``low`` to ``high``, sampled uniformly, or log-uniformly if ``log`` is set."""

    low: float
    high: float
    log: bool = False
    coordinates: ClassVar[int] = 1
    sql_type: ClassVar[str] = "double"

    def value(self, coord: float) -> float:
        value = (
            self.low * (self.high / self.low) ** coord
            if self.log
            else self.low + (self.high - self.low) * coord
        )
        return float(min(value, self.high))


@dataclass(frozen=True)
class IntRange:
    """An integer from ``low`` to ``high``, inclusive."""

    low: int
    high: int
    coordinates: ClassVar[int] = 1
    sql_type: ClassVar[str] = "int"

    def value(self, coord: float) -> int:
        return min(self.low + math.floor(coord * (self.high - self.low + 1)), self.high)


@dataclass(frozen=True)
class Choice:
    """A categorical parameter that takes one of ``names``."""

    names: Sequence[str]
    coordinates: ClassVar[int] = 1
    sql_type: ClassVar[str] = "string"

    def value(self, coord: float) -> str:
        return self.names[IntRange(0, len(self.names) - 1).value(coord)]


@dataclass(frozen=True)
class SizeListRange:
    """A list whose length is drawn from ``count`` and whose entries are drawn from ``size``."""

    count: IntRange
    size: IntRange
    sql_type: ClassVar[str] = "array<int>"

    @property
    def coordinates(self) -> int:
        return 1 + self.count.high

    def value(self, count_coord: float, *size_coords: float) -> list[int]:
        return [
            self.size.value(coord)
            for coord in size_coords[: self.count.value(count_coord)]
        ]


SearchSpace = Mapping[str, FloatRange | IntRange | Choice | SizeListRange]


def dimensions(space: SearchSpace) -> int:
    """Return the number of dimensions of the search space."""
    return sum(parameter.coordinates for parameter in space.values())


def decode_point(space: SearchSpace, point: Sequence[float]) -> dict[str, Any]:
    """Decode a point in the unit hypercube into parameter values."""
    coords = iter(point)
    return {
        name: p.value(*(float(next(coords)) for _ in range(p.coordinates)))
        for name, p in space.items()
    }
