-- For every replacement order, the first order of its replacement chain and its length.
with recursive e as (
  select distinct increment_id as src, original_increment_id as dst
  from shop_order where original_increment_id is not null
),
nd as (select src, count(distinct dst) as n, min(dst) as dst from e group by src),
walk(start, cur, depth, bad, visited) as (
  select src, dst, 1, n > 1, [src] from nd
  union all
  select w.start, nd.dst, w.depth + 1, nd.n > 1 or list_contains(w.visited, w.cur),
         list_append(w.visited, w.cur)
  from walk w join nd on nd.src = w.cur
  where not w.bad
),
f as (
  select start, arg_max(cur, depth) as cur, max(depth) as depth, bool_or(bad) as bad
  from walk group by start
)
select start as increment_id,
       case when bad then null else cur end as root_increment_id,
       case when bad then null else depth end as depth
from f
