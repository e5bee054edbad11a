"""Probability of eventual approval, modeled as an absorbing Markov chain over application states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from lendmill import schemas
from lendmill.operators.events import count_documents_with_status
from lendmill.operators.ordered import with_previous
from lendmill.operators.rows import prepend_key_hash, union_all
from lendmill.operators.skew import detect_hot_keys
from lendmill.scratch import materialize, settled

# The two absorbing states. Transient states are identified by their JSON representation.
_SUCCESS, _FAILURE = "success", "failure"

# Probabilities this small are lost to floating-point rounding when summed, so they can be pruned.
_NEGLIGIBLE_SHARE = 1e-24

# A state with at most this out-degree can be bypassed from any source state.
_FEW_MOVES = 64


def outcome_probabilities(events: DataFrame) -> DataFrame:
    """Return event counts and the approval probability per state (risk level, decision, pending documents)."""
    transitions = materialize(_count_transitions(events), "moves")
    outgoing = transitions.where("source IS NOT NULL")
    visit_counts = (
        transitions.selectExpr("target AS state", "count AS arrived"),
        outgoing.selectExpr("source AS state", "count AS left"),
    )
    states = (
        union_all(visit_counts)
        .groupBy("state")
        .agg(
            F.sum("arrived").alias("events_count"),
            (F.sum("arrived") - zeroifnull(F.sum("left"))).alias("ended_count"),
        )
    )
    states = materialize(states.withColumn("source", to_json("state")), "states")
    absorbing_state = when(
        col("state.decision_status") == "approved", _SUCCESS
    ).otherwise(_FAILURE)
    counts = states.select(
        "source", absorbing_state.alias("target"), col("ended_count").alias("share")
    ).union(outgoing.select(to_json("source"), to_json("target"), "count"))
    success_probabilities = _to_the_ends(counts).where(col("target") == _SUCCESS)
    return states.join(success_probabilities, "source", "left").select(
        "state.*",
        "events_count",
        "ended_count",
        zeroifnull("share").alias("approval_probability"),
    )


@settled
def _to_the_ends(counts: DataFrame) -> DataFrame:
    """Replace transitions into transient states with their outgoing transitions until all targets are absorbing.

    All states are processed at once, so the path length covered doubles with each iteration. A high-degree state
    (hub) is bypassed only from a source with at least the same out-degree. The hub therefore eliminates its
    low-degree neighbors first, which avoids a Cartesian product between them.
    """
    transitions = _normalised(counts)
    while not transitions.where(~col("target").isin(_SUCCESS, _FAILURE)).isEmpty():
        out_degrees = materialize(
            transitions.selectExpr(
                "source AS target", "width AS target_width"
            ).distinct(),
            "widths",
        )
        with_degrees = transitions.join(out_degrees, "target", "left")
        is_bypassed = coalesce(
            col("target_width") <= greatest("width", lit(_FEW_MOVES)), lit(False)
        )
        outgoing = transitions.selectExpr(
            "source AS target", "target AS next", "share AS next_share"
        )
        two_step_transitions = (
            with_degrees.where(is_bypassed)
            .join(outgoing, "target")
            .selectExpr("source", "next", "share * next_share")
        )
        transitions = _normalised(
            with_degrees.where(~is_bypassed)
            .select("source", "target", "share")
            .union(two_step_transitions)
        )
    return transitions


def _normalised(moves: DataFrame) -> DataFrame:
    """Normalize weights per source and add its out-degree as ``width``. Drop self-loops, which only delay absorption."""
    outgoing = (
        moves.where("source != target")
        .groupBy("source", "target")
        .agg(F.sum("share").alias("share"))
    )
    outgoing = outgoing.where(col("share") > _NEGLIGIBLE_SHARE)
    totals = outgoing.groupBy(*prepend_key_hash("source")).agg(
        F.sum("share").alias("total"), count("*").alias("width")
    )
    probabilities = outgoing.join(totals, "source").selectExpr(
        "source", "target", "share / total AS share", "width"
    )
    return materialize(probabilities, "shares")


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions per ``source`` and ``target`` state. A null source marks the start of an application."""
    has_pending = count_documents_with_status(col("documents"), "pending") > 0
    state = struct(
        "scoring_risk_level", "decision_status", has_pending.alias("has_pending")
    )
    key = ["application_id"]
    visits = materialize(
        events.dropna(subset=key).select(
            *key, *schemas.LOG_ORDER, state.alias("target")
        ),
        "visits",
    )
    with_previous_state = with_previous(
        visits, key, schemas.LOG_ORDER, detect_hot_keys(visits, key), carried=["target"]
    )
    return with_previous_state.groupBy(
        col("previous.target").alias("source"), "target"
    ).count()


def _solve_in_one_task(ends: DataFrame, transitions: DataFrame) -> DataFrame:
    """Solve for the eventual ``ended`` and ``approved`` probabilities, given the immediate ones in ``ends``."""

    def solve_absorption(
        immediate: np.ndarray, transition_matrix: np.ndarray
    ) -> np.ndarray:
        # Exclude states that cannot reach the outcome from the linear system, so their probability is exactly zero.
        can_reach = frontier = immediate > 0
        while frontier.any():
            frontier = transition_matrix[:, frontier].any(axis=1) & ~can_reach
            can_reach = can_reach | frontier
        probabilities = np.zeros(len(immediate))
        probabilities[can_reach] = np.linalg.solve(
            np.eye(can_reach.sum()) - transition_matrix[np.ix_(can_reach, can_reach)],
            immediate[can_reach],
        )
        return probabilities.clip(0, 1)

    def solve(chain: pd.DataFrame) -> pd.DataFrame:
        states = chain[chain["next"].isna()]
        edges = chain[chain["next"].notna()]
        state_index = pd.Index(states["name"])
        transition_matrix = np.zeros((len(state_index), len(state_index)))
        transition_matrix[
            state_index.get_indexer(edges["name"]),
            state_index.get_indexer(edges["next"]),
        ] = edges["share"]
        probabilities = {
            outcome: solve_absorption(states[outcome].to_numpy(), transition_matrix)
            for outcome in ("ended", "approved")
        }
        return pd.DataFrame({"name": state_index, **probabilities})

    return (
        union_all([ends, transitions])
        .groupBy()
        .applyInPandas(solve, "name string, ended double, approved double")
    )


def _solve_iteratively(
    ends: DataFrame, transitions: DataFrame, core_states: DataFrame
) -> DataFrame:
    """Propagate absorption probabilities one transition at a time until the unabsorbed mass is negligible.

    An application that cycles between states a million times would need as many iterations. Transitions among
    ``core_states``, the most visited states, are therefore solved exactly in each iteration.
    """
    core_transitions = transitions.join(core_states, "name", "left_semi").join(
        core_states.toDF("next"), "next", "left_semi"
    )
    core_transitions = materialize(core_transitions, "core-steps")
    other_transitions = materialize(
        transitions.join(core_transitions, ["name", "next"], "left_anti"), "steps"
    )

    probabilities, residual = ends, float("inf")
    while True:
        outgoing = look_up(
            other_transitions, probabilities.withColumnRenamed("name", "next"), ["next"]
        )
        contributions = ends.unionByName(
            outgoing.selectExpr(
                "name", "share * ended AS ended", "share * approved AS approved"
            )
        )
        totals = contributions.groupBy("name").agg(
            F.sum("ended").alias("ended"), F.sum("approved").alias("approved")
        )
        core_probabilities = _solve_in_one_task(
            totals.join(core_states, "name", "left_semi"), core_transitions
        )
        probabilities = materialize(
            totals.join(core_states, "name", "left_anti").unionByName(
                core_probabilities
            ),
            "chances",
        )

        # Rounding can keep the residual above the tolerance, so also stop once it no longer decreases.
        previous_residual, (residual,) = (
            residual,
            probabilities.agg(F.sum(1 - col("ended"))).first(),
        )
        if not _TOLERANCE < residual < previous_residual:
            return probabilities.select(
                "name", least("approved", lit(1.0)).alias("approved")
            )
