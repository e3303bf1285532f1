"""Apply a stream of revisions to the stored grants."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from almoner.operators.revisions import invalid_revisions
from almoner.plans.revisions import GrantStore
from almoner.schema import InputError
from almoner.sources.workspace import Workspace
from almoner.streaming.control import start

# Compact the grants table only once this fraction of it has been revised, rather than on every micro-batch.
_MAX_OVERLAY_FRACTION = 0.1


def apply_revision_stream(
    revisions: DataFrame, workspace: Workspace
) -> list[StreamingQuery]:
    """Apply each micro-batch to the workspace's `GrantStore` and quarantine invalid revisions.

    The latest revision of a grant takes precedence across all batches, so retries are idempotent.
    """
    store = GrantStore(workspace)
    if not store.exists():
        raise InputError(
            f"{workspace.folder} holds no grants to revise; load them first"
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        workspace.quarantine(
            f"streamed_revisions/batch={batch_id}", invalid_revisions(batch_df)
        )
        store.revise(batch_df, _MAX_OVERLAY_FRACTION)

    return [
        start(revisions.writeStream.foreachBatch(apply_batch), workspace, "revisions")
    ]
