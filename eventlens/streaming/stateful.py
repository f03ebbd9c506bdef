"""Per-key state machines for Structured Streaming (``applyInPandasWithState``).

Each function receives one key's new rows of a micro-batch (possibly none,
when an event-time timeout fires), reads and updates that key's state, and
returns output rows. State is one small record per key, kept in the
checkpoint, so a restart resumes where the stream stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState


def previous_actions(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Each action with the same user's previous action, carried across micro-batches."""
    prev = state.get[0] if state.exists else None
    rows = pd.concat(list(batches), ignore_index=True)
    if rows.empty:
        return
    rows = rows.sort_values(["ts_ms", "action_id"], kind="mergesort")
    actions = rows["action"].tolist()
    rows["prev_action"] = [prev, *actions[:-1]]
    state.update((actions[-1],))
    yield rows[["user_id", "action_id", "ts_ms", "action", "prev_action"]]


def reconcile_orders(tolerance_ms: int):
    """Reconcile one order's app and provider payments once the watermark has passed.

    The earliest row per side counts. When the watermark passes the earliest
    unreported time plus the tolerance, every row that could still match has
    arrived, and the order is reported: matched, or one row per present side.
    A side that first appears after that gets its own row, however late it
    comes. Each side is reported once; the state never expires, so a retry
    is never taken for a new order.
    """

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        app, prov, app_done, prov_done = state.get if state.exists else (None, None, False, False)
        if state.hasTimedOut:
            new_app, new_prov = app is not None and not app_done, prov is not None and not prov_done
            if new_app and new_prov and abs(app - prov) <= tolerance_ms:
                out = [(key[0], "matched", app, prov)]
            else:
                out = [(key[0], "left_only", app, None)] * new_app + [(key[0], "right_only", None, prov)] * new_prov
            state.update((app, prov, app is not None, prov is not None))
            yield pd.DataFrame(out, columns=["order_id", "status", "app_ts_ms", "provider_ts_ms"]).astype(
                {"app_ts_ms": "Int64", "provider_ts_ms": "Int64"}
            )
            return
        for pdf in batches:
            for side, ts in zip(pdf["side"], pdf["ts_ms"]):
                t = int(ts)
                if side == "app" and not app_done:
                    app = t if app is None else min(app, t)
                elif side != "app" and not prov_done:
                    prov = t if prov is None else min(prov, t)
        state.update((app, prov, app_done, prov_done))
        waiting = [t for t, done in ((app, app_done), (prov, prov_done)) if t is not None and not done]
        if waiting:
            state.setTimeoutTimestamp(max(min(waiting) + tolerance_ms, state.getCurrentWatermarkMs() + 1))

    return run
