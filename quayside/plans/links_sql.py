"""DuckDB reference queries for the link jobs."""

from quayside.plans.common_sql import (
    LATEST_RECORDS,
    PLACEHOLDERS,
    RESIDENT,
    null_if_placeholder,
    trim_lower,
)


def _normalise_url_sql(url: str) -> str:
    return f"regexp_replace(regexp_replace({trim_lower(url)}, '^https?://', ''), '/+$', '')"


def _names(link_col: str) -> str:
    return f"list_transform({link_col}, lambda link: names[link])"


HOMEWORLDS = f"""
SELECT p.*, w.name AS homeworld_name, w.url
FROM (SELECT {RESIDENT} FROM raw_people) p LEFT JOIN raw_planets w ON p.homeworld = w.url
"""

JOIN_LEFT_LOOKUP = """
SELECT p.name, p.homeworld, w.name AS homeworld_name, w.url
FROM raw_people p LEFT JOIN raw_planets w ON p.homeworld = w.url
"""

HOMEWORLD_JOIN_AUDIT = f"""
WITH counts AS (
    SELECT link, count(*) AS n_people_rows,
        (SELECT count(*) FROM raw_planets WHERE url = link) AS n_planet_rows
    FROM (SELECT {null_if_placeholder("homeworld")} AS link FROM raw_people) GROUP BY link
)
SELECT coalesce(link, '') AS homeworld, CASE
        WHEN link IS NULL THEN 'missing' WHEN n_planet_rows = 0 THEN 'unmatched'
        WHEN n_planet_rows = 1 THEN 'matched' ELSE 'multiplied' END AS status,
    n_people_rows, n_planet_rows, n_people_rows * greatest(1, n_planet_rows) AS n_output_rows
FROM counts
"""

REPAIR_HOMEWORLD_LINKS = f"""
WITH {LATEST_RECORDS},
links AS (SELECT url AS person_url, {null_if_placeholder("homeworld")} AS link FROM people)
SELECT DISTINCT ON (person_url) person_url, CASE
        WHEN link IS NULL THEN 'missing' WHEN url IS NULL THEN 'unmatched'
        WHEN url = link THEN 'exact' ELSE 'repaired' END AS link_status,
    url AS planet_url, name AS homeworld_name
FROM links LEFT JOIN planets ON {_normalise_url_sql("link")} = {_normalise_url_sql("url")}
ORDER BY person_url, url <> link, url
"""

PLANET_RESIDENT_STATS = f"""
WITH {LATEST_RECORDS},
dwellers AS (SELECT url AS person_url, {RESIDENT} FROM people)
SELECT w.url, w.name, count(person_url) AS n_people, count(mass) AS n_with_mass,
    avg(mass) AS mean_mass, median(mass) AS median_mass,
    first(person_url ORDER BY mass DESC, person_url) FILTER (mass IS NOT NULL) AS heaviest_url
FROM planets w LEFT JOIN dwellers ON homeworld = w.url GROUP BY ALL
"""

RESIDENTS_RECONCILE = f"""
WITH {LATEST_RECORDS},
listed AS (
    SELECT DISTINCT * FROM (SELECT url AS planet_url, unnest(residents) AS person_url FROM planets)
    WHERE person_url IS NOT NULL
),
claimed AS (
    SELECT homeworld AS planet_url, url AS person_url FROM people
    WHERE homeworld IN (SELECT url FROM planets)
),
one_sided AS (
    SELECT *, true AS is_listed FROM (FROM listed EXCEPT FROM claimed)
    UNION ALL SELECT *, false FROM (FROM claimed EXCEPT FROM listed)
)
SELECT planet_url, person_url, CASE
        WHEN NOT is_listed THEN 'not_listed' WHEN url IS NULL THEN 'unknown_person'
        ELSE 'not_claimed' END AS finding,
    homeworld
FROM one_sided LEFT JOIN people ON url = person_url
"""

RESOLVE_PEOPLE_LINKS = f"""
WITH {LATEST_RECORDS},
directory AS (
    SELECT map_from_entries(coalesce(list(DISTINCT (url, name)), [])) AS names FROM linked_resources
)
SELECT url, {_names("films")} AS film_names, {_names("species")} AS species_names,
    {_names("vehicles")} AS vehicle_names, {_names("starships")} AS starship_names
FROM people, directory
"""

DANGLING_LINKS = f"""
WITH links(table_name, column_name, url, target) AS (
    SELECT 'raw_people', 'homeworld', url, homeworld FROM raw_people
    UNION ALL SELECT 'raw_people', 'films', url, unnest(films) FROM raw_people
    UNION ALL SELECT 'raw_people', 'species', url, unnest(species) FROM raw_people
    UNION ALL SELECT 'raw_people', 'vehicles', url, unnest(vehicles) FROM raw_people
    UNION ALL SELECT 'raw_people', 'starships', url, unnest(starships) FROM raw_people
    UNION ALL SELECT 'raw_planets', 'residents', url, unnest(residents) FROM raw_planets
    UNION ALL SELECT 'raw_planets', 'films', url, unnest(films) FROM raw_planets
)
SELECT table_name, column_name, target, count(DISTINCT url) AS n_referrers,
    min(url) AS first_referrer
FROM links
WHERE target NOT IN {PLACEHOLDERS} AND CASE column_name
    WHEN 'homeworld' THEN target NOT IN (SELECT url FROM raw_planets)
    WHEN 'residents' THEN target NOT IN (SELECT url FROM raw_people)
    ELSE target NOT IN (SELECT url FROM linked_resources) END
GROUP BY ALL
"""
