-- Distinct trial customers registered yesterday (local UTC+7 day), total / iOS / Android.
with p as (select max("date") - 1 as y from member_snapshot),
t as (
  select customer_id, platform
  from trial_registration, p
  where cast(timezone('UTC', created_at) + interval 7 hour as date) = p.y
)
select 'A0_Free trial join (daily)' as "Metrics", cast(count(distinct customer_id) as double) as num from t
union all
select 'A1_Free trial join (daily) IOS', cast(count(distinct case when platform = 'mobile-ios' then customer_id end) as double) from t
union all
select 'A2_Free trial join (daily) Android', cast(count(distinct case when platform = 'mobile-android' then customer_id end) as double) from t
