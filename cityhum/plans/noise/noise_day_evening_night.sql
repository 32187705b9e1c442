-- Each building's day, evening and night levels per date, from readings cut into clock hours.
SELECT pk, noise_day, energy_mean(by_day) AS l_day, energy_mean(by_evening) AS l_evening,
       energy_mean(by_night) AS l_night,
       10 * log10((12 * pow(10, l_day / 10) + 4 * pow(10, (l_evening + 5) / 10)
            + 8 * pow(10, (l_night + 10) / 10)) / 24) AS l_den,
       sum(seconds) AS measured_seconds
FROM (SELECT pk, start::DATE AS noise_day,
             epoch(least(end_at, start + INTERVAL 1 HOUR) - greatest(begin_at, start)) AS seconds,
             if(hour(start) BETWEEN 7 AND 18, laeq, NULL) AS by_day,
             if(hour(start) BETWEEN 19 AND 22, laeq, NULL) AS by_evening,
             if(hour(start) NOT BETWEEN 7 AND 22, laeq, NULL) AS by_night
      FROM usable_readings, unnest(range(date_trunc('hour', begin_at), end_at, INTERVAL 1 HOUR)) AS hours(start))
GROUP BY pk, noise_day
