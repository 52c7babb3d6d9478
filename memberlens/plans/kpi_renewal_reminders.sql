-- Members shown the renewal reminder yesterday, and on or before yesterday.
with p as (select max("date") - 1 as y from member_snapshot),
r as (
  select customer_id, cast(timezone('UTC', popup_last_reminded_at) + interval 7 hour as date) as day
  from renewal_reminder
)
select 'G1.0_Remind_Daily' as "Metrics", cast(count(distinct case when day = y then customer_id end) as double) as num from r, p
union all
select 'G1.1_Remind_Total', cast(count(distinct case when day <= y then customer_id end) as double) from r, p
