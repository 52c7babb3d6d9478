-- Weekly landing-page visits by entry path and the share that goes on to a purchase.
with hit as (
  select s.row_no, fullVisitorId, visitId, strptime(shard, '%y%m%d')::date as d, h.i as place,
         s.hits[h.i].page.pagePath as path, s.hits[h.i].transaction.transactionId as sale
  from (select *, row_number() over () as row_no from web_session) s, lateral (select unnest(range(1, len(s.hits) + 1)) as i) h
),
entry as (
  select row_no, min(place) as place, min_by(path, place) as path from hit where path like '/hoivien%' group by row_no
),
visit as (
  select isoyear(h.d) || '-' || lpad(cast(week(h.d) as varchar), 2, '0') as isoyearweek,
         case when e.path like '%header_logo%' then 'Logo'
              when e.path like '/hoivien?src=pdp%' then 'PDP'
              when e.path like '/hoivien?src=checkout-payment%' then 'Checkout payment'
              when e.path like '/hoivien?src=checkout-success-banner%' then 'Checkout success banner'
              when e.path = '/hoivien' then 'Direct'
              when e.path = '/hoivien?src=search&searchredirect=hoivien' then 'Search direct'
              else 'Others' end as page_path,
         fullVisitorId, visitId, max(h.place > e.place and h.sale is not null) as bought
  from entry e join hit h using (row_no)
  where fullVisitorId is not null and visitId is not null
  group by all
)
select isoyearweek, page_path, count(*) as visits, count(*) filter (where bought) as purchases,
       count(*) filter (where bought) / count(*) as rate
from visit group by 1, 2
