"""Numerical solver for a constant compound growth rate."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    exp,
    lit,
    log,
    size,
    struct,
    transform,
    when,
)

from foliolake.functions.columns import let

_NEWTON_STEPS = 40


def solve_growth_factor(deposits: Column, ending_value: Column) -> Column:
    """Solve for the factor g > 0 at which the sum of ``amount * g ** age`` equals ``ending_value``.

    ``deposits`` is an array of positive amounts with their ages. The result is null unless the
    solution is unique: at least one deposit must have a positive age, and ``ending_value`` must
    exceed the sum of the deposits with age 0.

    With x = log g, the log of the sum is convex and increasing, so Newton's method converges from
    any point above the root. The initial guess is the smallest x at which a single deposit reaches
    the target. No term exceeds the target in later iterations, which prevents overflow.
    """
    zero = lit(0.0)
    compounding_deposits = F.filter(deposits, lambda d: d["age"] > 0)
    zero_age_deposits = F.filter(deposits, lambda d: d["age"] == 0)
    target = ending_value - aggregate(
        zero_age_deposits, zero, lambda acc, d: acc + d["amount"]
    )
    terms = transform(
        compounding_deposits,
        lambda d: struct(log(d["amount"]).alias("log_amount"), d["age"].alias("age")),
    )

    def solve(equation: Column) -> Column:
        terms = equation["terms"]
        log_target = equation["log_target"]

        def newton_step(x: Column, _: Column) -> Column:
            def add_term(acc: Column, term: Column) -> Column:
                scaled_term = exp(term["log_amount"] + term["age"] * x - log_target)
                return array(acc[0] + scaled_term, acc[1] + term["age"] * scaled_term)

            return aggregate(
                terms,
                array(zero, zero),
                add_term,
                lambda acc: x - log(acc[0]) * acc[0] / acc[1],
            )

        initial_guess = array_min(
            transform(terms, lambda t: (log_target - t["log_amount"]) / t["age"])
        )
        return exp(
            aggregate(array_repeat(zero, _NEWTON_STEPS), initial_guess, newton_step)
        )

    equation = struct(terms.alias("terms"), log(target).alias("log_target"))
    return when((size(compounding_deposits) > 0) & (target > 0), let(equation, solve))
