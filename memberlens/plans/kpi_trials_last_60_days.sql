-- Distinct trial customers of the last 60 local days (no upper bound), total / card / other.
with p as (select max("date") as as_of from member_snapshot),
t as (
  select customer_id, payment_method
  from trial_registration, p
  where cast(timezone('UTC', created_at) + interval 7 hour as date) >= p.as_of - 60
)
select 'B10_Free trial 60D' as "Metrics", cast(count(distinct customer_id) as double) as num from t
union all
select 'B11_CC', cast(count(distinct case when payment_method = 'cybersource' then customer_id end) as double) from t
union all
select 'B12_NCC', cast(count(distinct case when payment_method <> 'cybersource' then customer_id end) as double) from t
