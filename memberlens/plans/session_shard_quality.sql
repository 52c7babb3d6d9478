-- Per session shard: sessions, empty sessions, hits, visits, null paths, late sessions.
select shard,
  count(*) as sessions,
  count(*) filter (where hits is null or len(hits) = 0) as empty_sessions,
  cast(coalesce(sum(coalesce(len(hits), 0)), 0) as bigint) as hits,
  count(distinct case when fullVisitorId is not null and visitId is not null
                      then fullVisitorId || '|' || cast(visitId as varchar) end) as visits,
  cast(coalesce(sum(coalesce(len(list_filter(hits, lambda h: h.page.pagePath is null)), 0)), 0) as bigint) as null_paths,
  count(*) filter (where shard is distinct from strftime(cast(timezone('UTC', visitStartTime) as date), '%y%m%d')) as late_sessions
from web_session
group by shard
