-- The distinct accounts with their dates and history read. Months are oldest first, null if unreadable.
-- uses: distinct_accounts
WITH cut AS (
    SELECT *,
        CASE WHEN regexp_matches(open_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND open_date[:4] <> '0000'
            THEN try_strptime(open_date[:10], '%Y-%m-%d')::DATE END AS opened,
        CASE WHEN regexp_matches(closed_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND closed_date[:4] <> '0000'
            THEN try_strptime(closed_date[:10], '%Y-%m-%d')::DATE END AS closed,
        list_transform(
            range(1, length(payment_hist_string) + 1, 3),
            lambda start: substr(payment_hist_string, start, 3)) AS pieces
    FROM distinct_accounts
)
SELECT * EXCLUDE (pieces),
    opened IS NULL AND coalesce(trim(open_date, ' '), '') <> '' AS bad_open_date,
    closed IS NULL AND coalesce(trim(closed_date, ' '), '') <> '' AS bad_closed_date,
    CASE
        WHEN payment_hist_string = '' THEN [0]
        WHEN list_bool_and(list_transform(pieces, lambda piece: regexp_full_match(piece, '-?[0-9]+')))
            THEN TRY_CAST(pieces AS INTEGER[]) END AS months
FROM cut
