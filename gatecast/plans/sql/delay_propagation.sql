-- Each flight that started a chain of knock-on delays, and what followed from it.
WITH timed AS (
    SELECT *, (try(make_date(year, month, day)) - DATE '1970-01-01') * 1440
        + scheduled_departure // 100 * 60 + scheduled_departure % 100 AS moment
    FROM flights
    WHERE cancelled = 0 AND tail_number IS NOT NULL AND year BETWEEN 1 AND 9999
        AND scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
), legs AS (
    SELECT * FROM timed
    WHERE moment IS NOT NULL
    QUALIFY flight_id = min(flight_id) OVER (PARTITION BY tail_number, moment)
), linked AS (
    SELECT *, coalesce(
        late_aircraft_delay > 0 AND lag(arrival_delay) OVER rotation > 0
        AND lag(destination_airport) OVER rotation = origin_airport AND moment - lag(moment) OVER rotation <= 1440,
        false) AS inherits
    FROM legs
    WINDOW rotation AS (PARTITION BY tail_number ORDER BY moment)
), chained AS (
    SELECT *, count(*) FILTER (NOT inherits) OVER (PARTITION BY tail_number ORDER BY moment) AS chain FROM linked
)
SELECT first(flight_id ORDER BY moment) AS flight_id, first(airline ORDER BY moment) AS airline,
    first(origin_airport ORDER BY moment) AS origin_airport, first(arrival_delay ORDER BY moment) AS arrival_delay,
    count(*) - 1 AS knock_on_legs, (sum(late_aircraft_delay) FILTER (inherits))::BIGINT AS knock_on_minutes,
    last(flight_id ORDER BY moment) AS last_flight_id
FROM chained
GROUP BY tail_number, chain
HAVING count(*) > 1
