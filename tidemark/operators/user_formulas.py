"""Daily series that users define as formulas over panel series and over each other.

A formula is text such as ``([DGS10] - [DGS2]) / 2``: names in square brackets,
unsigned numbers, ``+ - * /`` and round brackets.  Python's own parser reads it
once the names and numbers are replaced.  Groups of formulas are computed side by
side, each from the series that it needs, so neither the number of formulas nor
that of series sets the width of a table.
"""

from __future__ import annotations

import ast
import operator
import re
import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.align import calendar_bounds, series_days
from tidemark.operators.formulas import div, present_names

# Python workers get these functions by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Formulas that one group computes.
GROUP = 16

_TOKEN = re.compile(r"\s*(?:\[(?P<name>[^\[\]]+)\]|(?P<number>[0-9]+(?:\.[0-9]+)?)|(?P<sign>[-+*/()]))\s*")
_OPERATIONS: dict[type, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: div,
}


@dataclass(frozen=True)
class Expression:
    """A read formula: its tree, and what each placeholder in the tree stands for."""

    tree: ast.expr
    operands: tuple[str | float, ...]

    def names(self) -> set[str]:
        """The series and formulas that it needs."""
        return {o for o in self.operands if isinstance(o, str)}

    def values(self, series: Mapping[str, np.ndarray], days: int) -> np.ndarray:
        """The formula over ``days`` values of its series; a missing operand (NaN) or a division by 0 gives NaN."""

        def build(node: ast.expr) -> np.ndarray:
            if isinstance(node, ast.BinOp):
                return _OPERATIONS[type(node.op)](build(node.left), build(node.right))
            operand = self.operands[int(node.id[1:])]
            return series[operand] if isinstance(operand, str) else np.full(days, operand)

        with np.errstate(all="ignore"):
            return build(self.tree)


def read_expression(text: str | None) -> Expression | None:
    """``text`` as an expression; None if it is null, empty or of another form."""
    operands: list[str | float] = []
    parts, at = [], 0
    text = text or ""
    while at < len(text):
        token = _TOKEN.match(text, at)
        if not token:
            return None
        at = token.end()
        if token["sign"]:
            parts.append(token["sign"])
        else:
            parts.append(f"x{len(operands)}")
            operands.append(token["name"] if token["name"] else float(token["number"]))
    try:
        tree = ast.parse(" ".join(parts), mode="eval").body
    except (SyntaxError, RecursionError, MemoryError):  # broken off, or brackets nested too deeply
        return None
    nodes = [n for n in ast.walk(tree) if isinstance(n, ast.expr)]
    if all(isinstance(n, ast.Name) or isinstance(n, ast.BinOp) and type(n.op) in _OPERATIONS for n in nodes):
        return Expression(tree, tuple(operands))
    return None


def plan(formulas: list[tuple[int, str, str | None]], known: set[str]) -> tuple[list[dict[str, Expression]], list[tuple[int, str, str]]]:
    """The formulas that can run, level by level, and ``(id, name, reason)`` of the others.

    A level needs only series in ``known`` and formulas of earlier levels.  A name
    means the known series, or else the formula with the lowest id so called.
    """
    waiting: dict[str, tuple[int, Expression]] = {}
    out, taken = [], set()
    for number, name, text in sorted(formulas, key=lambda f: f[0]):
        expression = read_expression(text)
        reason = "named like a panel series" if name in known else "defined before" if name in taken else None if expression else "not an expression"
        taken.add(name)
        if reason:
            out.append((number, name, reason))
        else:
            waiting[name] = number, expression
    levels, ready = [], set(known)
    while level := {name: e for name, (_, e) in waiting.items() if e.names() <= ready}:
        levels.append(level)
        ready |= level.keys()
        waiting = {name: w for name, w in waiting.items() if name not in level}
    for name, (number, expression) in waiting.items():
        unknown = sorted(expression.names() - ready - waiting.keys())
        out.append((number, name, f"needs {', '.join(unknown)}" if unknown else "needs a formula left out, or itself"))
    return levels, out


def _needs(names: list[str], formulas: Mapping[str, Expression]) -> set[str]:
    """``names`` and everything that they are computed from, series and formulas."""
    found, waiting = set(), list(names)
    while waiting:
        if (name := waiting.pop()) not in found:
            found.add(name)
            waiting += formulas[name].names() if name in formulas else ()
    return found


def _evaluate(table: pa.Table, wanted: list[str], steps: list[tuple[str, str]]) -> pa.Table:
    """The formulas ``wanted`` on every day of the calendar, whose ends are among the dates of ``table``.

    ``steps`` are the formulas to compute, as text, in an order in which each finds what it needs.
    """
    dates = table.column("date").cast(pa.int32()).to_numpy()
    first, count = dates.min(), int(dates.max() - dates.min()) + 1
    names = table.column("symbol").combine_chunks().dictionary_encode()
    codes = names.indices.fill_null(-1).to_numpy()
    order = np.argsort(codes, kind="stable")
    edges = np.searchsorted(codes[order], np.arange(len(names.dictionary) + 1))
    known: dict[str, np.ndarray] = {}
    for name, a, b in zip(names.dictionary.to_pylist(), edges[:-1], edges[1:], strict=True):
        days, values = series_days(table.take(pa.array(order[a:b])))
        known[name] = np.full(count, np.nan)
        known[name][days - first] = values
    for name, text in steps:
        known[name] = read_expression(text).values(known, count)
    days = pa.array(np.tile(np.arange(first, first + count, dtype="int32"), len(wanted))).cast(pa.date32())
    symbols = pa.array(wanted, pa.string()).take(pa.array(np.repeat(np.arange(len(wanted)), count)))
    values = pa.array(np.concatenate([known[name] for name in wanted]), pa.float64(), from_pandas=True)
    return pa.table({"symbol": symbols, "date": days, "value": values})


def user_series(panel: DataFrame, formulas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``symbol, date, value`` of every formula that can run, one row a day, and the formulas left out.

    ``panel`` has every day of its series, or is an observed panel.  The definitions
    are planned on the driver, as text.  Each group of formulas gets the series that
    it needs, also through other formulas, and computes those again where it needs them.
    """
    spark = panel.sparkSession
    defined = sorted((tuple(r) for r in formulas.select("formula_id", "name", "expression").collect()), key=lambda f: f[0])
    named = {name for _, name, _ in defined} | {n for *_, text in defined if (e := read_expression(text)) for n in e.names()}
    levels, out = plan(defined, present_names(panel, named))
    runs = {name: expression for level in levels for name, expression in level.items()}
    texts = {name: text for _, name, text in reversed(defined)}
    order = list(runs)
    groups = [order[k : k + GROUP] for k in range(0, len(order), GROUP)]
    needs = [_needs(group, runs) for group in groups]
    places = {name: k for k, name in enumerate(order)}
    steps = [[(name, texts[name]) for name in sorted(need & runs.keys(), key=places.__getitem__)] for need in needs]

    reads = [(k, name) for k, need in enumerate(needs) for name in need - runs.keys()]
    to = spark.createDataFrame(reads, "group int, _symbol string")
    series = panel.join(F.broadcast(to), F.col("symbol") == F.col("_symbol")).drop("_symbol")
    ends = spark.range(len(groups)).select(F.col("id").cast("int").alias("group"), F.explode(F.array(*calendar_bounds(panel))).alias("date"))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        group = key[0].as_py()
        return _evaluate(table, groups[group], steps[group])

    rows = series.unionByName(ends, allowMissingColumns=True).groupBy("group").applyInArrow(run, "symbol string, date date, value double")
    return rows, spark.createDataFrame(out, "formula_id long, name string, reason string")
