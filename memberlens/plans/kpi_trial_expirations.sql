-- Trial subscriptions whose local end date is yesterday (no row when zero) or before
-- today (always a row), by the payment of their registration.
with p as (select max("date") as as_of, max("date") - 1 as y from member_snapshot),
s as (
  select s.customer_id, cast(timezone('UTC', s.end_date) + interval 7 hour as date) as end_day,
         exists (select 1 from trial_registration t where t.trial_sub_id = s.id and t.payment_method = 'cybersource') as card,
         exists (select 1 from trial_registration t where t.trial_sub_id = s.id and t.payment_method <> 'cybersource') as other
  from member_subscription s
  where s.id in (select trial_sub_id from trial_registration)
),
m as (
  select 'F1.0_expiration (daily)' as "Metrics", cast(count(distinct case when end_day = y then customer_id end) as double) as num from s, p
  union all select 'F1.1_expiration_CC (daily)', cast(count(distinct case when end_day = y and card then customer_id end) as double) from s, p
  union all select 'F1.2_expiration_NCC (daily)', cast(count(distinct case when end_day = y and other then customer_id end) as double) from s, p
  union all select 'F3.0_expiration (total)', cast(count(distinct case when end_day < as_of then customer_id end) as double) from s, p
  union all select 'F3.1_expiration_CC (total)', cast(count(distinct case when end_day < as_of and card then customer_id end) as double) from s, p
  union all select 'F3.2_expiration_NCC (total)', cast(count(distinct case when end_day < as_of and other then customer_id end) as double) from s, p
)
select * from m where "Metrics" not like 'F1.%' or num > 0
