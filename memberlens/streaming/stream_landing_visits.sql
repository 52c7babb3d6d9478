-- Distinct landing visits per unpadded ISO week of shard (the streamed count must equal it).
with h as (
  select strptime(shard, '%y%m%d')::date as d, fullVisitorId || '-' || cast(visitId as varchar) as visit,
         unnest(hits).page.pagePath as path
  from web_session
),
v as (
  select cast(isoyear(d) as varchar) || '-' || cast(week(d) as varchar) as iosyearweek, visit,
         bool_or(path like '%/hoivien%') as any_hit, bool_or(path like '/hoivien%') as prefixed
  from h where visit is not null group by 1, 2
)
select iosyearweek, count(*) as visits, count(*) filter (where prefixed) as prefixed_visits
from v where any_hit group by 1
