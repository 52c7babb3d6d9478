-- Paid subscriptions taken after a free trial: yesterday and before today, by trial payment.
with p as (select max("date") as as_of, max("date") - 1 as y from member_snapshot),
pairs as (
  select s.id, t.payment_method
  from member_subscription s join trial_registration t
    on t.customer_id = s.customer_id and t.trial_sub_id <= s.id
),
renewal as (
  select id,
         bool_or(payment_method = 'cybersource') as card,
         bool_or(payment_method <> 'cybersource') as other
  from pairs
  where id not in (select trial_sub_id from trial_registration)
  group by id
),
s as (
  select s.customer_id, cast(timezone('UTC', s.created_at) + interval 7 hour as date) as day,
         coalesce(r.card, false) as card, coalesce(r.other, false) as other
  from member_subscription s join renewal r on r.id = s.id
  where s.status = 1
),
m as (
  select 'F2.0_renewal (daily)' as "Metrics", cast(count(distinct case when day = y then customer_id end) as double) as num from s, p
  union all select 'F2.1_renewal_CC (daily)', cast(count(distinct case when day = y and card then customer_id end) as double) from s, p
  union all select 'F2.2_renewal_NCC (daily)', cast(count(distinct case when day = y and other then customer_id end) as double) from s, p
  union all select 'F4.0_renewal (total)', cast(count(distinct case when day < as_of then customer_id end) as double) from s, p
  union all select 'F4.1_renewal_CC', cast(count(distinct case when day < as_of and card then customer_id end) as double) from s, p
  union all select 'F4.2_renewal_NCC', cast(count(distinct case when day < as_of and other then customer_id end) as double) from s, p
)
select * from m where "Metrics" <> 'F2.0_renewal (daily)' or num > 0
