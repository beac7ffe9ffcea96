"""Row-level SQL expressions for vector norms and for converting an image's cosine similarities to tags."""

from collections.abc import Callable, Sequence

from stillroom.functions import sql
from stillroom.settings import ScoringRule

SCORE_DECIMALS = 4


def l2_norm(vector: str, width: int) -> str:
    """Return the L2 norm, or null unless the vector contains exactly ``width`` finite numbers."""
    finish_lambda = f"total -> if({sql.is_finite('total')}, sqrt(total), NULL)"
    return f"if(size({vector}) = {width}, aggregate({vector}, 0D, (total, x) -> total + double(x) * x, {finish_lambda}), NULL)"


def l2_normalize(vector: str, norm: str) -> str:
    """Scale the vector to unit length. A zero vector stays zero, and a null norm returns null."""
    scaled = sql.let(
        "divisor",
        f"greatest({norm}, 1e-12D)",
        f"transform({vector}, x -> float(x / divisor))",
    )
    return f"if({norm} IS NULL, NULL, {scaled})"


def softmax(cosines: str, scale: float) -> str:
    """Convert cosine similarities to probabilities with a scaled softmax."""
    return _with_probability(
        cosines,
        scale,
        lambda to_probability: f"transform({cosines}, x -> {to_probability('x')})",
    )


def argmax(cosines: str) -> str:
    """Return the zero-based index of the maximum value (the first if tied), or null for an empty array."""
    return f"int(array_position({cosines}, array_max({cosines})) - 1)"


def top_entries(cosines: str, rule: ScoringRule) -> str:
    """Return the top-k (position, probability) pairs meeting the threshold, highest first, ties in vocabulary order."""

    def filter_by_threshold(to_probability: Callable[[str], str]) -> str:
        probability = to_probability(f"{cosines}[i - 1]")
        indices = f"filter(sequence(0, size({cosines})), i -> i > 0 AND {probability} >= {sql.double(rule.threshold)})"
        return f"transform({indices}, i -> named_struct('negated', -{probability}, 'position', i - 1))"

    ranked = (
        f"sort_array({_with_probability(cosines, rule.scale, filter_by_threshold)})"
    )
    pair = "named_struct('position', entry.position, 'probability', -entry.negated)"
    return f"transform(slice({ranked}, 1, {rule.top_k}), entry -> {pair})"


def scored_tags(cosines: str, labels: str | Sequence[str], rule: ScoringRule) -> str:
    """Return the (label, score) pairs selected by ``rule``. Scores are rounded after filtering and not renormalised.

    ``labels`` is an array expression or a Python sequence of label names, in the same order as ``cosines``.
    """
    label_array = labels if isinstance(labels, str) else sql.string_array(labels)
    pair = f"named_struct('label', {label_array}[kept.position], 'score', round(kept.probability, {SCORE_DECIMALS}))"
    return f"transform({top_entries(cosines, rule)}, kept -> {pair})"


def _with_probability(
    cosines: str, scale: float, body: Callable[[Callable[[str], str]], str]
) -> str:
    """Build an expression by calling ``body`` with a function that maps a cosine to its softmax probability.

    The maximum is subtracted before exponentiation to prevent overflow.
    """

    def shifted_exp(cosine: str) -> str:
        return f"exp({sql.double(scale)} * ({cosine} - best))"

    result = body(lambda cosine: f"{shifted_exp(cosine)} / total")
    aggregate_expr = f"aggregate({cosines}, 0D, (total, x) -> total + {shifted_exp('x')}, total -> {result})"
    return sql.let("best", f"array_max({cosines})", aggregate_expr)
