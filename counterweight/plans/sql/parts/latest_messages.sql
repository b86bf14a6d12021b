-- Each response's last word in the feed.
SELECT *
FROM survey_feed
QUALIFY row_number() OVER (
    PARTITION BY response_id ORDER BY answered_at DESC NULLS LAST, message_id DESC
) = 1
