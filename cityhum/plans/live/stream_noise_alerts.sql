-- Each building's unbroken loud periods, as if all rows had arrived at once.
SELECT pk, min(begin_at) AS begin_at, max(end_at) AS end_at, count(*) AS n_rows, max(laeq) AS peak_laeq
FROM (SELECT *, count(*) FILTER (reach < begin_at) OVER (PARTITION BY pk ORDER BY begin_at, row_no) AS alert_no
      FROM (SELECT *, max(end_at) OVER (PARTITION BY pk ORDER BY begin_at, row_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
            FROM noise_rows
            WHERE pk IS NOT NULL AND end_at > begin_at AND laeq >= 70))
GROUP BY pk, alert_no
