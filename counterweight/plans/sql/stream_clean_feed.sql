-- The distinct complete forms of the feed that lie inside all five fences of the main wave.
WITH fences AS $outlier_fence_trace,
messages AS MATERIALIZED (SELECT * FROM $recoded_messages WHERE is_complete)
SELECT DISTINCT $modelled
FROM messages
WHERE message_id IN (
    SELECT message_id
    FROM messages UNPIVOT (x FOR feature IN ($numeric)) JOIN fences USING (feature)
    WHERE x BETWEEN lower_fence AND upper_fence
    GROUP BY message_id
    HAVING count(*) = 5
)
