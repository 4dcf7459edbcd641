WITH changes AS $stream_stock_changes
SELECT
    versions.*,
    (
        SELECT min(snapshot_at) FROM changes
        WHERE changes.symbol = versions.symbol AND snapshot_at > valid_to
    ) AS returned_at
FROM $stock_versions AS versions
SEMI JOIN changes
    ON changes.symbol = versions.symbol AND snapshot_at = valid_to AND change_type = 'removed'
