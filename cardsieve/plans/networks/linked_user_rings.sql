WITH RECURSIVE members AS (FROM ${meeting_members}),
links AS (SELECT DISTINCT a.user_id, b.user_id AS partner FROM members a JOIN members b USING (meeting)),
reached AS (
    SELECT user_id, user_id AS origin FROM links GROUP BY user_id HAVING user_id = min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (user_id) WHERE partner > origin
), rings AS (SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id)
SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_size,
    (SELECT count(*) FROM members m WHERE m.user_id = rings.user_id) AS meeting_count
FROM rings
