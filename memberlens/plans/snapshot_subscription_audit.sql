-- Runs of days on which the membership list and the subscriptions disagree, found day by day.
with span as (select min("date") as lo, max("date") as hi from member_snapshot),
covered as (
  select distinct id as subscription_id, customer_id, unnest(generate_series(s, e, interval 1 day))::date as d
  from (select id, customer_id,
               cast(timezone('UTC', start_date) + interval 7 hour as date) as s,
               cast(timezone('UTC', end_date) + interval 7 hour as date) as e
        from member_subscription where status = 1)
),
listed as (select distinct order_id as subscription_id, customer_id, "date" as d from member_snapshot),
problems as (
  select *, 'missing' as problem from (select * from covered except select * from listed), span where d between lo and hi
  union all
  select *, 'extra' from (select * from listed except select * from covered), span
),
numbered as (
  select *, d - cast(row_number() over (partition by subscription_id, customer_id, problem order by d) as integer) as run
  from problems
)
select subscription_id, customer_id, problem, min(d) as from_date, max(d) as to_date, cast(count(*) as integer) as days
from numbered group by subscription_id, customer_id, problem, run
