"""SQL expressions for run ids, row status, content hashes and image ids."""

# Only this exact status is a success; null and variants such as 'OK' are failures.
IS_OK = "(status <=> 'ok')"
IS_OK_IMAGE = f"({IS_OK} AND image_hash IS NOT NULL)"

# Aggregates for the total, successful and failed row counts.
STATUS_COUNTS = (
    "count(*) AS total_images",
    f"count_if({IS_OK}) AS ok_count",
    f"count_if(NOT {IS_OK}) AS error_count",
)


def sanitize_run_id(request_id: str) -> str:
    """Make a scheduler request id path-safe: replace ``:`` and ``+`` with ``_`` and truncate to 64 characters."""
    return f"left(translate({request_id}, ':+', '__'), 64)"


def content_hash(content: str) -> str:
    """Return the lowercase hex SHA-256 digest of a file's bytes."""
    return f"sha2({content}, 256)"


def image_id(run_id: str, source_path: str) -> str:
    """Return a deterministic id for a file within a run, so that task retries produce the same id."""
    return f"sha2(concat(length({run_id}), '/', {run_id}, '/', {source_path}), 256)"
