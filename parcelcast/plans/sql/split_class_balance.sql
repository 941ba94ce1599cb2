WITH sizes AS (
    SELECT label, count(*) AS "all" FROM {{labelled_shipments}} GROUP BY label
),
first_draw AS (
    SELECT
        * EXCLUDE (total, wanted, whole),
        whole + (row_number() OVER by_remainder <= wanted - sum(whole) OVER ())::INT AS test
    FROM (
        SELECT *, sum("all") OVER () AS total, (total + 4) // 5 AS wanted, wanted * "all" // nullif(total, 0) AS whole
        FROM sizes
    )
    WINDOW by_remainder AS (ORDER BY wanted * "all" % nullif(total, 0) DESC, label)
),
second_draw AS (
    SELECT
        * EXCLUDE (total, wanted, whole),
        whole + (row_number() OVER by_remainder <= wanted - sum(whole) OVER ())::INT AS validation
    FROM (
        SELECT *, sum(rest) OVER () AS total, (total + 4) // 5 AS wanted, wanted * rest // nullif(total, 0) AS whole
        FROM (SELECT *, "all" - test AS rest FROM first_draw)
    )
    WINDOW by_remainder AS (ORDER BY wanted * rest % nullif(total, 0) DESC, label)
),
subsets AS (
    SELECT *, rest AS train_full, rest - validation AS train, sign(rest) * max(rest) OVER () AS balanced
    FROM second_draw
)
SELECT subset, label, size::BIGINT AS row_count, size / sum(size) OVER (PARTITION BY subset) AS share
FROM subsets
UNPIVOT (size FOR subset IN ("all", train, validation, test, train_full, balanced))
WHERE size > 0
