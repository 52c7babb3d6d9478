-- One row per hit of the sessions of the seven shards ending on the reporting day.
with p as (
  select strftime(max("date") - 6, '%y%m%d') as lo, strftime(max("date"), '%y%m%d') as hi
  from member_snapshot
),
s as (
  select shard, fullVisitorId || '-' || cast(visitId as varchar) as visit, hits
  from web_session, p where shard between p.lo and p.hi
),
e as (
  select shard, visit, unnest(range(1, len(hits) + 1)) as hit_no, unnest(hits) as hit from s
)
select shard, visit, cast(hit_no as integer) as hit_no, hit.page.pagePath as page_path,
       hit."transaction".transactionId as transaction_id, hit."type" as hit_type
from e
