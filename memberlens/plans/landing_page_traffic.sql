-- Weekly landing-page visits by entry path, with each path's share of landing visits.
with p as (
  select strftime(max("date") - 49 - cast(dayofweek(max("date") - 49) as integer), '%y%m%d') as lo,
         strftime(max("date") - 1, '%y%m%d') as hi
  from member_snapshot
),
h as (
  select strptime(s.shard, '%y%m%d')::date as d, s.fullVisitorId || '-' || cast(s.visitId as varchar) as visit,
         unnest(s.hits).page.pagePath as path
  from web_session s, p
  where s.shard between p.lo and p.hi
),
k as (
  select cast(isoyear(d) as varchar) || '-' || lpad(cast(week(d) as varchar), 2, '0') as isoyearweek, visit, path
  from h
),
landing as (
  select isoyearweek, count(distinct visit) as visit from k where path like '%/hoivien%' group by 1
),
cls as (
  select isoyearweek, visit,
    case when path like '%header_logo%' then 'Logo'
         when path like '/hoivien?src=pdp%' then 'PDP'
         when path like '/hoivien?src=checkout-payment%' then 'Checkout payment'
         when path like '/hoivien?src=checkout-success-banner%' then 'Checkout success banner'
         when path = '/hoivien' then 'Direct'
         when path = '/hoivien?src=search&searchredirect=hoivien' then 'Search direct'
         else 'Others' end as page_path
  from k where path like '/hoivien%'
)
select isoyearweek, 'Landing' as page_path, visit, 1.0 as pct from landing
union all
select c.isoyearweek, c.page_path, count(distinct c.visit), count(distinct c.visit) / max(l.visit)
from cls c join landing l on l.isoyearweek = c.isoyearweek
group by 1, 2
