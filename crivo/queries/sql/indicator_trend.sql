WITH stripped AS (
    SELECT * REPLACE (trim(run_stamp, :white_space) AS run_stamp, trim(value, :white_space) AS value) FROM indicator_reports
),
winners AS (
    SELECT schema_name, indicator, run_stamp, arg_max(value, report_line)::DOUBLE AS score
    FROM stripped
    WHERE regexp_full_match(run_stamp, '[0-9]{8}_[0-9]{4}') AND year(try_strptime(run_stamp, '%Y%m%d_%H%M')) > 0
        AND regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
    GROUP BY ALL
)
SELECT *, row_number() OVER series AS run_no, lag(run_stamp) OVER series AS previous_stamp,
    score - lag(score) OVER series AS score_change, score - first(score) OVER series AS total_change,
    coalesce(['DOWN', 'SAME', 'UP'][sign(score_change) + 2], 'FIRST') AS direction
FROM winners
WINDOW series AS (PARTITION BY schema_name, indicator ORDER BY run_stamp)
