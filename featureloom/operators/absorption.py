"""Win probabilities for each state of an absorbing Markov chain.

Uses block Jacobi iteration. States are partitioned into blocks of bounded size, with the most visited
states in a single block, since most transitions and nearly all cycles occur among them. In each iteration
a task solves one block exactly, using the other blocks' probabilities from the previous iteration. Along
with the win probability, each iteration tracks the probability mass that is still undecided.

The mass that later iterations absorb for a state is a mixture of the mass the last iteration absorbed for
the other states. The minimum and maximum win ratios of that iteration therefore bound the win ratio of all
undecided mass (MacQueen, 1966). The bounds converge at the chain's mixing rate, long before all mass is absorbed.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.operators.rows import union_by_name
from featureloom.operators.skew import HotKeys, salted_lookup_join
from featureloom.sources.files import Location
from featureloom.sources.scratch import staged, temporary_dir

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BLOCK_STATES = 512
RELATIVE_ERROR = 1e-5

_OUTCOMES = ("win", "loss", "undecided")
# The outcome probabilities, plus the win and loss increments from the last iteration.
_PROBABILITY_COLUMNS = (*_OUTCOMES, "new_win", "new_loss")
_PROBABILITY_SCHEMA = "state string, " + ", ".join(
    f"{name} double" for name in _PROBABILITY_COLUMNS
)


def _solve_block(rows: pa.Table) -> pa.Table:
    """Solve a block's outcome probabilities from its internal transitions and the outcomes of leaving it.

    State elimination avoids subtraction, so very small probabilities stay accurate and zeros stay exact.
    """
    transitions = rows.filter(rows["target"].is_valid())
    states = rows.filter(rows["target"].is_null())
    state_names = states["state"].combine_chunks()
    num_states = len(states)
    matrix = np.column_stack(
        [
            np.zeros((num_states, num_states)),
            *(states[name].to_numpy() for name in _PROBABILITY_COLUMNS),
        ]
    )
    matrix[
        tuple(
            pc.index_in(transitions[endpoint], state_names).to_numpy()
            for endpoint in ("state", "target")
        )
    ] = transitions["share"].to_numpy()
    for state, outgoing in enumerate(matrix):
        outgoing[state] = 0
        outgoing /= outgoing[: num_states + len(_OUTCOMES)].sum()
        predecessors = np.flatnonzero(matrix[:, state])
        matrix[predecessors] += np.outer(matrix[predecessors, state], outgoing)
        matrix[predecessors, state] = 0
    return pa.table(
        [state_names, *matrix[:, num_states:].T.copy()],
        ["state", *_PROBABILITY_COLUMNS],
    )


def _propagate_one_step(
    direct_outcomes: DataFrame,
    transitions: DataFrame,
    probabilities: DataFrame,
    hot: HotKeys,
) -> DataFrame:
    """Add each state's ``direct_outcomes`` to the ``probabilities`` of its targets, weighted by ``transitions``."""
    joined = salted_lookup_join(
        transitions,
        probabilities.withColumnRenamed("state", "target"),
        ["target"],
        "inner",
        hot,
    )
    weighted = joined.selectExpr(
        "state", *(f"share * {name} AS {name}" for name in _PROBABILITY_COLUMNS)
    )
    return (
        union_by_name(direct_outcomes, weighted)
        .groupBy("state")
        .agg(*(F.sum(name).alias(name) for name in _PROBABILITY_COLUMNS))
    )


def _compress_chains(
    direct_outcomes: DataFrame,
    transitions: DataFrame,
    top_states: list[str],
    hot: HotKeys,
    scratch_dir: Location,
) -> tuple[DataFrame, DataFrame]:
    """Redirect transitions to bypass states outside ``top_states`` that have at most one outgoing transition.

    This path compression adds no transitions and halves a chain of such states on each pass, whereas
    the solver would need one iteration per state in the chain.
    """
    while True:
        outgoing = transitions.groupBy("state").agg(
            F.count("*").alias("links"),
            F.min("target").alias("beyond"),
            F.sum("share").alias("through"),
        )
        candidates = direct_outcomes.filter(~F.col("state").isin(top_states)).join(
            outgoing, "state", "left"
        )
        chain_states = candidates.filter("links IS NULL OR links = 1").selectExpr(
            "state AS target", "beyond", "coalesce(through, 0) AS through"
        )
        joined = staged(
            salted_lookup_join(transitions, chain_states, ["target"], hot=hot),
            scratch_dir,
        )
        compressible = joined.filter("through IS NOT NULL")
        if compressible.isEmpty():
            return direct_outcomes, transitions
        direct_outcomes = staged(
            _propagate_one_step(direct_outcomes, compressible, direct_outcomes, hot),
            scratch_dir,
        )
        redirected = joined.selectExpr(
            "state", "nvl(beyond, target) AS target", "share * nvl(through, 1) AS share"
        )
        transitions = staged(
            redirected.filter("share > 0")
            .groupBy("state", "target")
            .agg(F.sum("share").alias("share")),
            scratch_dir,
        )


def compute_absorption_probabilities(
    states: DataFrame, transitions: DataFrame, block_size: int = MAX_BLOCK_STATES
) -> DataFrame:
    """Return each ``state`` with its win probability in the ``chance`` column.

    The probability is exactly 0 if no win is reachable, and otherwise accurate to ``RELATIVE_ERROR``.

    Args:
        states: ``state``, its transition count as ``weight``, and its probabilities of an immediate
            ``win`` or ``loss``. An absorbing state must be reachable from every state.
        transitions: ``state``, ``target`` and the transition probability as ``share``.
        block_size: Approximate number of states solved together in one task.
    """
    top_states = [
        state
        for (state,) in states.orderBy(F.desc("weight"), "state")
        .select("state")
        .take(block_size)
    ]
    num_blocks = math.ceil(states.count() / block_size)
    hot = HotKeys.measure(transitions, ["target"])

    def get_block_id(column: str) -> Column:
        return F.when(F.col(column).isin(top_states), -1).otherwise(
            F.pmod(F.xxhash64(column), F.lit(num_blocks))
        )

    direct_outcomes = states.selectExpr(
        "state", "win", "loss", "0D AS undecided", "win AS new_win", "loss AS new_loss"
    )
    zero_increments = {"new_win": F.lit(0.0), "new_loss": F.lit(0.0)}
    probabilities = states.selectExpr(
        "state", "0D AS win", "0D AS loss", "1D AS undecided"
    ).withColumns(zero_increments)
    with temporary_dir(states.sparkSession, "chances") as scratch_dir:
        direct_outcomes, transitions = _compress_chains(
            direct_outcomes, transitions, top_states, hot, scratch_dir
        )
        is_intra_block, winnable_count = (
            get_block_id("state") == get_block_id("target"),
            None,
        )
        while True:
            solver_input = union_by_name(
                transitions.filter(is_intra_block),
                _propagate_one_step(
                    direct_outcomes,
                    transitions.filter(~is_intra_block),
                    probabilities,
                    hot,
                ),
            )
            by_block = solver_input.withColumn("block", get_block_id("state")).groupBy(
                "block"
            )
            probabilities = staged(
                by_block.applyInArrow(_solve_block, _PROBABILITY_SCHEMA), scratch_dir
            )
            direct_outcomes, previous_winnable_count = (
                direct_outcomes.withColumns(zero_increments),
                winnable_count,
            )
            (
                winnable_count,
                unresolved_count,
                max_undecided_ratio,
                min_win_ratio,
                max_win_ratio,
            ) = probabilities.selectExpr(
                "count_if(win > 0)",
                "count_if(win = 0 AND undecided > 0)",
                "nvl(max(try_divide(undecided, win)), 0)",
                "nvl(min(try_divide(new_win, new_win + new_loss)), 0)",
                "nvl(max(try_divide(new_win, new_win + new_loss)), 0)",
            ).collect()[
                0
            ]
            is_within_tolerance = (
                max_win_ratio == min_win_ratio
                or max_undecided_ratio * (max_win_ratio - min_win_ratio) / 2
                <= RELATIVE_ERROR
            )
            # Once an iteration finds no new state that can reach a win, no later iteration will.
            if is_within_tolerance and (
                not unresolved_count or winnable_count == previous_winnable_count
            ):
                win_probability = F.least(
                    F.col("win")
                    + F.col("undecided") * (min_win_ratio + max_win_ratio) / 2,
                    F.lit(1.0),
                )
                return staged(
                    probabilities.select(
                        "state",
                        F.when(F.col("win") > 0, win_probability)
                        .otherwise(0.0)
                        .alias("chance"),
                    )
                )
