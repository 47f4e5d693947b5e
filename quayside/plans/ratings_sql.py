"""DuckDB reference queries for the exact jobs on published submissions."""

from quayside.plans.common_sql import LATEST_RECORDS, VERDICTS, trim_lower


def _build_iteration_ctes(iteration: int) -> str:
    return f"""
scores_{iteration} AS MATERIALIZED (
    SELECT name, lead_actor, count(*) AS n_ratings, avg(rating - bias) AS score
    FROM published JOIN offsets_{iteration - 1} USING (partition_key) GROUP BY ALL
),
offsets_{iteration} AS MATERIALIZED (
    SELECT partition_key, sum(rating - score) / (count(*) + 5) AS bias
    FROM published JOIN scores_{iteration} USING (name, lead_actor) GROUP BY ALL
)"""


FILM_RATINGS = f"""
WITH {VERDICTS}
SELECT {trim_lower("name")} AS name, {trim_lower("lead_actor")} AS lead_actor, count(*) AS n_ratings,
    count(DISTINCT partition_key) AS n_files, avg(rating) AS mean_rating,
    min(rating) AS min_rating, max(rating) AS max_rating
FROM published GROUP BY 1, 2
"""

TOP_FILMS_PER_ACTOR = f"""
SELECT lead_actor, (row_number() OVER (
        PARTITION BY lead_actor ORDER BY mean_rating DESC, n_ratings DESC, name
    ))::INTEGER AS place,
    name, n_ratings, mean_rating
FROM ({FILM_RATINGS}) QUALIFY place <= 3
"""

SUSPECT_RATING_FILES = f"""
WITH {VERDICTS},
gaps AS (
    SELECT submission_id, abs(rating - (
        SELECT avg(o.rating) FROM published o
        WHERE o.name = p.name AND o.lead_actor = p.lead_actor
            AND o.partition_key <> p.partition_key
    )) AS gap
    FROM published p
)
SELECT filename AS partition_key, count(gap) AS n_compared, avg(gap) AS mean_gap,
    coalesce(n_compared >= 10 AND round(mean_gap, 9) > 2, false) AS suspect
FROM current_lists LEFT JOIN gaps USING (submission_id) GROUP BY filename
"""

DEBIASED_FILM_SCORES = f"""
WITH {VERDICTS},
offsets_0 AS (SELECT DISTINCT partition_key, 0::DOUBLE AS bias FROM published),
{",".join(_build_iteration_ctes(iteration) for iteration in range(1, 11))}
SELECT * FROM scores_10
"""

PEOPLE_FILM_RATINGS = f"""
WITH {VERDICTS}, {LATEST_RECORDS},
scores AS (
    SELECT l.url AS link, avg(rating) AS score
    FROM (SELECT DISTINCT * FROM linked_resources) l
    JOIN published p ON {trim_lower("l.name")} = {trim_lower("p.name")} GROUP BY l.url
),
links AS (SELECT DISTINCT * FROM (SELECT url, unnest(films) AS link FROM people))
SELECT url, count(link) AS n_films, count(score) AS n_rated, avg(score) AS mean_score
FROM people LEFT JOIN links USING (url) LEFT JOIN scores USING (link) GROUP BY url
"""

ACTOR_SPELLING_GROUPS = f"""
WITH RECURSIVE
spellings AS (
    SELECT lead_actor, count(*) AS n_rows FROM submission_rows WHERE lead_actor IS NOT NULL
    GROUP BY lead_actor
),
uses AS (SELECT DISTINCT name, lead_actor, {trim_lower("lead_actor")} AS form FROM submission_rows),
links AS MATERIALIZED (
    SELECT DISTINCT a.lead_actor AS one, b.lead_actor AS other
    FROM uses a JOIN uses b USING (name)
    WHERE len(list_filter(range(length(a.form) + 1), lambda i: left(a.form, i) = left(b.form, i)
        AND (a.form[i + 2:] IN (b.form[i + 1:], b.form[i + 2:]) OR a.form[i + 1:] = b.form[i + 2:])
    )) > 0
),
reach(lead_actor, member) AS (
    SELECT lead_actor, lead_actor FROM spellings
    UNION
    SELECT lead_actor, other FROM reach JOIN links ON one = member
)
SELECT s.lead_actor, s.n_rows, first(member ORDER BY m.n_rows DESC, member) AS canonical,
    count(*) AS group_size
FROM spellings s JOIN reach USING (lead_actor) JOIN spellings m ON m.lead_actor = member
GROUP BY s.lead_actor, s.n_rows
"""
