-- Each customer's newest version, unless it closes the account.
SELECT *, bool_or(update_id IS NULL) OVER (PARTITION BY customer_id) AS in_starting_book
FROM {_versions}
QUALIFY NOT is_closed AND 1 = row_number() OVER (
    PARTITION BY customer_id ORDER BY scored_at DESC NULLS LAST, update_id DESC)
