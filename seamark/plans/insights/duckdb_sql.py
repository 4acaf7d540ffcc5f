"""DuckDB SQL for detecting operations that may be duplicate reports of the same incident."""

DUPLICATE_ALERT_PAIRS = """
with points as (
    select operation_id, epoch_us(date_heure_reception_alerte) as micros,
        radians(latitude) as north, radians(longitude) as east
    from operations where latitude between -90 and 90 and longitude between -180 and 180)
select one.operation_id as first_id, other.operation_id as second_id,
    abs(one.micros - other.micros) // 1000000 as gap_seconds,
    2 * 6371 * asin(sqrt(least(1, sin((one.north - other.north) / 2) ** 2
        + cos(one.north) * cos(other.north) * sin((one.east - other.east) / 2) ** 2))) as distance_km
from points one join points other on other.micros between one.micros - 1800000000 and one.micros + 1800000000
where first_id < second_id and distance_km <= 2"""

DUPLICATE_ALERT_CLUSTERS = f"""
with recursive pairs as materialized ({DUPLICATE_ALERT_PAIRS}),
links as (select first_id as one, second_id as other from pairs union all select second_id, first_id from pairs),
reached (operation_id, origin) as (
    select operation_id, operation_id from operations
    union
    select other, origin from reached join links on one = operation_id where origin < other)
select *, count(*) over (partition by incident_id) as n_operations
from (select operation_id, min(origin) as incident_id from reached group by 1)"""
