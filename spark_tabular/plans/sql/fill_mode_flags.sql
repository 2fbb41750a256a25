WITH m_host_is_superhost AS (
  SELECT host_is_superhost AS v FROM listings WHERE host_is_superhost IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1
),
m_host_has_profile_pic AS (
  SELECT host_has_profile_pic AS v FROM listings WHERE host_has_profile_pic IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1
),
m_instant_bookable AS (
  SELECT instant_bookable AS v FROM listings WHERE instant_bookable IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1
)
SELECT id,
  coalesce(host_is_superhost, (SELECT v FROM m_host_is_superhost)) AS host_is_superhost,
  coalesce(host_has_profile_pic, (SELECT v FROM m_host_has_profile_pic)) AS host_has_profile_pic,
  coalesce(instant_bookable, (SELECT v FROM m_instant_bookable)) AS instant_bookable
FROM listings
