WITH RECURSIVE names AS (
    SELECT supplier.name, supplier.city, lower(trim(supplier.name, ' ')) AS folded FROM first_suppliers
), links AS (
    -- At most one edit apart: equal once up to one character is cut from each at the same place.
    SELECT city, a.name AS near, b.name AS far
    FROM names AS a JOIN names AS b USING (city)
    WHERE list_bool_or(list_transform(range(length(a.folded) + 1), lambda kept:
        a.folded[:kept] = b.folded[:kept]
        AND list_has_any([a.folded[kept + 1:], a.folded[kept + 2:]], [b.folded[kept + 1:], b.folded[kept + 2:]])))
), reachable (name, city, other) AS (
    SELECT name, city, name FROM names
    UNION
    SELECT name, city, far FROM reachable JOIN links USING (city) WHERE near = other
)
SELECT name, city, min(other) AS group_name, count(*) AS group_size FROM reachable GROUP BY name, city
