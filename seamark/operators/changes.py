"""Set-based inserts, updates, deletes and upserts by key.

A change request has a key, an action and new values for some columns. Applying requests in order needs no loop: a key
always exists after an INSERT and never after a DELETE, whether or not that request was accepted. The latest preceding
INSERT or DELETE therefore determines whether the key exists when each request is applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seamark.functions.sql_text import name, names
from seamark.operators.dedupe import last_per_key
from seamark.operators.joins import lookup
from seamark.operators.ordering import KeyOrder


def evaluate_requests(
    requests_df: DataFrame,
    target_df: DataFrame,
    key: str,
    action_col: str,
    order_by: Sequence[str],
    like: DataFrame,
) -> DataFrame:
    """Evaluate each request given all preceding ones, adding `outcome`, `exists_after` and `on_stored_row`.

    The outcome is 'applied', 'duplicate_key', 'not_found' or 'bad_type'. `on_stored_row` is true if the request matches
    the original target row, not one inserted later. `like` is a cheap table with the requests' key and order columns.
    """
    action_col = name(action_col)
    exists_after_sql = (
        f"case {action_col} when 'INSERT' then true when 'DELETE' then false end"
    )
    flagged_df = lookup(
        requests_df,
        target_df.selectExpr(name(key), "true as _stored"),
        [key],
        like=like,
    )
    scanned_df = KeyOrder(like, [key], order_by).scan(
        flagged_df,
        before={
            "_left": exists_after_sql,
            "_deleted": f"if({action_col} = 'DELETE', true, null)",
        },
    )
    exists_before_sql = "coalesce(_left, _stored, false)"
    return scanned_df.selectExpr(
        *map(name, requests_df.columns),
        f"""case when {action_col} = 'INSERT' then if({exists_before_sql}, 'duplicate_key', 'applied')
                 when {action_col} in ('UPDATE', 'DELETE') then if({exists_before_sql}, 'applied', 'not_found')
                 else 'bad_type' end as outcome""",
        f"coalesce({exists_after_sql}, {exists_before_sql}) as exists_after",
        "_stored is not null and _deleted is null as on_stored_row",
    )


def get_net_changes(
    evaluated_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the last applied request per key. It sets every request column, so it supersedes all earlier requests."""
    return last_per_key(evaluated_df.filter("outcome = 'applied'"), [key], order_by)


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Apply the output of `get_net_changes`, setting `columns`. Newly inserted rows are null in all other columns."""
    updates_df = changes_df.filter("exists_after and on_stored_row").select(
        key, *columns
    )
    inserts_df = changes_df.filter("exists_after and not on_stored_row").select(
        key, *columns
    )
    deletes_df = changes_df.filter("not (exists_after and on_stored_row)")
    retained_df = update_rows(
        target_df.join(deletes_df, key, "left_anti"), updates_df, key
    )
    return retained_df.unionByName(inserts_df, allowMissingColumns=True)


def update_rows(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Update matching rows from `updates_df`, which must have one row per key. Nulls overwrite existing values.

    Columns missing from the target are added, and are null for unmatched rows.
    """
    target_cols = target_df.columns
    update_cols = [column for column in updates_df.columns if column != key]
    joined_df = target_df.join(
        updates_df.selectExpr(name(key), f"struct({names(update_cols)}) as _new"),
        key,
        "left",
    )

    def build_column_expr(column: str) -> str:
        old = name(column) if column in target_cols else "null"
        return (
            f"if(_new is null, {old}, _new.{name(column)}) as {name(column)}"
            if column in update_cols
            else old
        )

    return joined_df.selectExpr(
        *map(build_column_expr, dict.fromkeys([*target_cols, *update_cols]))
    )


def upsert_rows(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows, one per key, and add `merge_action`: inserted, updated, unchanged or kept."""
    value_cols = [column for column in target_df.columns if column != key]
    old_df = target_df.selectExpr(name(key), f"struct({names(value_cols)}) as _old")
    new_df = source_df.selectExpr(name(key), f"struct({names(value_cols)}) as _new")
    merged_df = old_df.join(new_df, key, "full").selectExpr(
        name(key),
        "coalesce(_new, _old) as _row",
        """case when _new is null then 'kept' when _old is null then 'inserted'
                when _new = _old then 'unchanged' else 'updated' end as merge_action""",
    )
    return merged_df.selectExpr(name(key), "_row.*", "merge_action")
