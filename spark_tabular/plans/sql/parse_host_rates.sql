SELECT id,
  CASE WHEN regexp_full_match(trim(regexp_replace(host_response_rate, '%+$', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(regexp_replace(host_response_rate, '%+$', '')) AS DOUBLE) END AS host_response_rate,
  CASE WHEN regexp_full_match(trim(regexp_replace(host_acceptance_rate, '%+$', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(regexp_replace(host_acceptance_rate, '%+$', '')) AS DOUBLE) END AS host_acceptance_rate
FROM listings
