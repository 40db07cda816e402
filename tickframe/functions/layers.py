"""Apply feature steps side by side instead of one after another.

Feature steps are written as chains of ``withColumn``/``withColumns``/``drop`` calls. Applied
directly, each call that holds a window expression becomes its own Window operator, and every
operator re-reads the rows. Here the calls of all steps that are ready at the same time go into
one ``withColumns``, so that their windows share an operator, and all sliding statistics that are
ready at the same time are computed in one pass (see :mod:`tickframe.functions.sliding`).
"""

from __future__ import annotations

import inspect
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame

from .sliding import PLACE, SlidingSeries, add_statistics, with_places
from .windows import Series


class Calls:
    """Takes the calls of one step and keeps them in order, each with the statistics noted for it."""

    def __init__(self, series: SlidingSeries) -> None:
        self.series = series
        self.added: list[tuple[dict[str, Column], dict[str, tuple]]] = []
        self.dropped: list[str] = []

    def withColumn(self, name: str, column: Column) -> Calls:
        return self.withColumns({name: column})

    def withColumns(self, columns: dict[str, Column]) -> Calls:
        self.added.append((columns, dict(self.series.noted)))
        self.series.noted.clear()
        return self

    def drop(self, *names: str) -> Calls:
        self.dropped += names
        return self


def takes(*columns: str) -> Callable[[Callable], Callable]:
    """Name the columns that a step takes from other steps."""
    def mark(step: Callable) -> Callable:
        step.inputs = columns
        return step
    return mark


def layered(df: DataFrame, steps: Iterable[Callable], series: Series = Series()) -> DataFrame:
    """Apply each step as soon as the columns that it takes from earlier steps are there (see :func:`takes`).

    Columns of ``df`` need no mention. A step that leaves a name out makes Spark fail on the unknown column.
    Steps with a parameter ``s`` get ``series`` there, with all look-backs computed in batches. Steps that no
    other one waits for come last, so that fewer columns are carried along.
    """
    noting = SlidingSeries(series)
    made_at: dict[str, tuple[int, int]] = {}  # after how many passes of statistics, and then of layers
    planned = []
    for step in steps:
        inputs = getattr(step, "inputs", ())
        calls = step(Calls(noting), **({"s": noting} if "s" in inspect.signature(step).parameters else {}))
        at, places = max((made_at[name] for name in inputs if name in made_at), default=(0, -1)), []
        for columns, noted in calls.added:
            if twice := made_at.keys() & columns.keys():
                raise ValueError(f"columns are defined twice: {sorted(twice)}")
            ready = max((made_at.get(x, (0, 0))[0] + 1 for _, sources, _ in noted.values() for x in sources), default=0)
            at = max((at[0], at[1] + 1), (ready, 0))
            places.append(at)
            made_at |= dict.fromkeys(columns, at)
        planned.append((calls, places, set(inputs)))

    passes = max((at[0] for at in made_at.values()), default=0)
    awaited = set().union(*[inputs for _, _, inputs in planned])
    layers: dict[int, dict[int, dict[str, Column]]] = defaultdict(lambda: defaultdict(dict))
    first_use: dict[str, int] = {}
    last_use: dict[str, int] = {}
    statistics: dict[str, tuple] = {}
    for calls, places, _ in planned:
        waits = any(awaited & columns.keys() for columns, _ in calls.added)
        delay = 0 if waits or not places else passes - places[-1][0]
        for (columns, noted), (after, layer) in zip(calls.added, places, strict=True):
            layers[after + delay][layer] |= columns
            statistics |= noted
            for name in noted:
                first_use[name] = min(first_use.get(name, passes), after + delay)
                last_use[name] = max(last_use.get(name, 0), after + delay)
        last_use |= dict.fromkeys(calls.dropped, places[-1][0] + delay if places else 0)

    if passes:
        df = with_places(df, series)
    for done in range(passes + 1):
        if now := {name: noted for name, noted in statistics.items() if first_use[name] == done}:
            df = add_statistics(df, now)
        for _, columns in sorted(layers[done].items()):
            df = df.withColumns(columns)
        df = df.drop(*[name for name, last in last_use.items() if last == done])
    return df.drop(PLACE)
