-- Each building's energy mean over all time.
SELECT pk, energy_mean(laeq) AS laeq FROM usable_readings GROUP BY pk
