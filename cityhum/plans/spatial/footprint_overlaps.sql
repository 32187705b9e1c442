-- The pairs of footprints of which two edges meet, or one holds a vertex of the other.
WITH edges AS (
    SELECT pk, member_no, vertex_no, v.x, v.y, next_x, next_y, next_x - v.x AS dx, next_y - v.y AS dy
    FROM footprints JOIN vertices AS v USING (source, row_no)
    WHERE next_x IS NOT NULL
), compared AS (
    SELECT p, q FROM footprints AS a
    JOIN footprints AS b ON a.pk != b.pk AND a.min_x <= b.max_x AND b.min_x <= a.max_x AND a.min_y <= b.max_y
         AND b.min_y <= a.max_y
    JOIN edges AS p ON p.pk = a.pk
    JOIN edges AS q ON q.pk = b.pk
), contacts AS (
    SELECT p.pk AS one, q.pk AS other FROM compared
    WHERE sign(p.dx * (q.y - p.y) - p.dy * (q.x - p.x)) * sign(p.dx * (q.next_y - p.y) - p.dy * (q.next_x - p.x)) <= 0
      AND sign(q.dx * (p.y - q.y) - q.dy * (p.x - q.x)) * sign(q.dx * (p.next_y - q.y) - q.dy * (p.next_x - q.x)) <= 0
      AND greatest(least(p.x, p.next_x), least(q.x, q.next_x))
           <= least(greatest(p.x, p.next_x), greatest(q.x, q.next_x))
      AND greatest(least(p.y, p.next_y), least(q.y, q.next_y))
           <= least(greatest(p.y, p.next_y), greatest(q.y, q.next_y))
    UNION
    SELECT p.pk, q.pk FROM compared
    WHERE (q.y > p.y) != (q.next_y > p.y) AND p.x < q.x + (p.y - q.y) * q.dx / q.dy
    GROUP BY p.pk, p.vertex_no, q.pk, q.member_no
    HAVING count(*) % 2 = 1
)
SELECT DISTINCT a.pk AS pk_a, b.pk AS pk_b, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS centre_distance,
       a.path = b.path AS same_vertices
FROM contacts JOIN footprints AS a ON a.pk = least(one, other) JOIN footprints AS b ON b.pk = greatest(one, other)
