"""Named row rules and table checks, as plain Column predicates.

A ``Rule`` is violated by a row when its predicate is true; an unknown (null)
predicate is no violation. A ``Check`` is a table-level condition that every
row must satisfy; by default a row whose condition is unknown fails it.
"""

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    violated: Callable[[], Column]

    def column(self) -> Column:
        return self.violated()


@dataclass(frozen=True)
class Check:
    name: str
    holds: Callable[[], Column]
    null_fails: bool = True

    def failed(self) -> Column:
        """True for a row that fails the check."""
        ok = self.holds()
        if self.null_fails:
            return ~F.coalesce(ok, F.lit(False))
        return ~F.coalesce(ok, F.lit(True))


def reason_column(rules) -> Column:
    """Comma-joined names of the violated rules, in rule order; '' when none is violated."""
    return F.concat_ws(",", *[F.when(r.column(), F.lit(r.name)) for r in rules])


def rule_array(reason) -> Column:
    """The rule names of a reason string as an array; empty for ''."""
    r = F.col(reason) if isinstance(reason, str) else reason
    return F.when(r == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(r, ","))
