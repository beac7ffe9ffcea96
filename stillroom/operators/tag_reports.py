"""Reports on the tags and scores stored as JSON strings in manifests and the dataset."""

from pyspark.sql import DataFrame

from stillroom.core.relational import with_columns, first_per_key, aggregate_by
from stillroom.core.runtime import save
from stillroom.functions import json_text, sql
from stillroom.functions.runs import IS_OK, IS_OK_IMAGE
from stillroom.operators.components import connected_components
from stillroom.operators.history import distinct_rows, latest_snapshot
from stillroom.operators.manifests import tags_from_json
from stillroom.settings import ScoringRule


def filter_by_tags(dataset: DataFrame, tag: str, more_than: int) -> DataFrame:
    """Return published ok rows that contain ``tag`` (exact match) or whose tag count exceeds ``more_than``."""
    has_tag = f"array_contains(list, {sql.text(tag)})"
    tag_summary = (
        f"named_struct('parsed', list, 'tag_count', size(list), 'has_tag', {has_tag})"
    )
    # Use a generator expression so the optimizer doesn't re-parse the JSON for each filter predicate.
    parsed = dataset.where(IS_OK).selectExpr(
        "*",
        f"inline(transform(array({json_text.parse_string_array('tags')}), list -> {tag_summary}))",
    )
    filtered = parsed.where(f"has_tag OR tag_count > {more_than}")
    return distinct_rows(
        filtered, "run_id", "image_hash", "parsed AS tags", "tag_count", "has_tag"
    )


def tag_counts(tagged: DataFrame) -> DataFrame:
    """Return each tag's row count, scored row count and mean score from the ``tags`` array and ``tag_scores`` map."""
    exploded = tagged.selectExpr("explode(array_distinct(tags)) AS tag", "tag_scores")
    return aggregate_by(
        exploded,
        ["tag"],
        "count(*) AS image_count",
        "count(tag_scores[tag]) AS scored_count",
        "avg(tag_scores[tag]) AS avg_confidence",
    )


def tag_stats(dataset: DataFrame) -> DataFrame:
    """Compute ``tag_counts`` over the published ok rows."""
    return tag_counts(
        tags_from_json(distinct_rows(dataset.where(IS_OK), "tags", "tag_scores"))
    )


def top_confidence(manifests: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top images ranked by their highest tag score in any row. Scores outside [0, 1] are ignored."""
    entries = f"filter(map_entries({json_text.parse_number_object('tag_scores')}), entry -> entry.value BETWEEN 0 AND 1)"
    ranked = f"sort_array(transform({entries}, entry -> named_struct('negated', -entry.value, 'top_tag', entry.key)))"
    top_tags = manifests.where(IS_OK_IMAGE).selectExpr(
        "image_hash", "run_id", "source_path", f"inline(slice({ranked}, 1, 1))"
    )
    images = first_per_key(top_tags, "image_hash", "negated, source_path, run_id")
    return (
        images.orderBy("negated", "image_hash")
        .limit(limit)
        .selectExpr(
            "row_number() OVER (ORDER BY negated, image_hash) AS confidence_rank",
            "* EXCEPT (negated)",
            "-negated AS top_score",
        )
    )


def label_overlap(
    manifests: DataFrame, threshold: float = ScoringRule.threshold
) -> DataFrame:
    """Return label pairs that score at least ``threshold`` on the same images, with their Jaccard index."""
    return _compute_overlap(_count_cooccurrences(manifests, threshold))


def redundant_label_groups(
    manifests: DataFrame,
    threshold: float = ScoringRule.threshold,
    min_jaccard: float = 0.1,
) -> DataFrame:
    """Group labels that overlap directly or transitively, and suggest keeping the most frequent in each group."""
    cooccurrences = _count_cooccurrences(manifests, threshold)
    edges = _compute_overlap(cooccurrences).where(
        f"jaccard >= {sql.double(min_jaccard)}"
    )
    components = connected_components(
        edges.selectExpr("label_a AS a", "label_b AS b")
    ).toDF("label", "root")
    group_window = "OVER (PARTITION BY coalesce(root, label))"
    return (
        _label_counts(cooccurrences)
        .join(components, "label", "left")
        .selectExpr(
            "label",
            "image_count",
            f"(min(struct(-image_count, label)) {group_window}).label AS keep_label",
            f"int(count(*) {group_window}) AS group_size",
        )
    )


def _count_cooccurrences(manifests: DataFrame, threshold: float) -> DataFrame:
    """Count images for each pair of labels, including self-pairs.

    Images are pre-aggregated by label set, so pairs are generated once per distinct set rather than per image.
    Stored scores need not sum to one, so a set can be large: its labels are exploded and repartitioned before pairing.
    """
    latest = latest_snapshot(manifests.where(IS_OK), "written_at")
    high_scores = f"map_filter({json_text.parse_number_object('tag_scores')}, (label, score) -> score >= {sql.double(threshold)})"
    label_sets = aggregate_by(
        latest.selectExpr(f"sort_array(map_keys({high_scores})) AS labels"),
        ["labels"],
        "count(*) AS images",
    )
    exploded = label_sets.selectExpr(
        "*", "posexplode(labels) AS (position, label_a)"
    ).repartition("labels", "position")
    pairs = with_columns(
        exploded, label_b="explode(slice(labels, position + 1, size(labels)))"
    )
    return save(
        aggregate_by(pairs, ["label_a", "label_b"], "sum(images) AS both_count")
    )


def _label_counts(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.where("label_a = label_b").selectExpr(
        "label_a AS label", "both_count AS image_count"
    )


def _compute_overlap(cooccurrences: DataFrame) -> DataFrame:
    counts = _label_counts(cooccurrences)
    return (
        cooccurrences.where("label_a != label_b")
        .join(counts.toDF("label_a", "a_count"), "label_a")
        .join(counts.toDF("label_b", "b_count"), "label_b")
        .selectExpr(
            *cooccurrences.columns,
            "a_count",
            "b_count",
            "both_count / (a_count + b_count - both_count) AS jaccard",
        )
    )
