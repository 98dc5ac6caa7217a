-- Demand per date, hour and origin station code: the demand-model label.
SELECT date, hour, start_station_name_idx, day_of_week, is_weekend, CAST(sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS BIGINT) AS total_demand
FROM hour_facts
GROUP BY date, hour, start_station_name_idx, day_of_week, is_weekend
