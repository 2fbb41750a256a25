select id,
  case when license is not null then dense_rank() over (order by license nulls last) - 1 end as license_index,
  case when license is null then 0 else count(*) over (partition by license) end as license_rows
from listings
