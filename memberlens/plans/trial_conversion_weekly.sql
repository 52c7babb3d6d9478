-- Share of trial customers per sign-up week and payment class who took a paid renewal.
with pairs as (
  select s.id, s.customer_id, s.status
  from member_subscription s join trial_registration t
    on t.customer_id = s.customer_id and t.trial_sub_id <= s.id
),
converted as (
  select distinct customer_id from pairs
  where status = 1 and id not in (select trial_sub_id from trial_registration)
),
regs as (
  select cast(timezone('UTC', created_at) + interval 7 hour as date) as d, customer_id,
         case when payment_method is null then 'unknown'
              when payment_method = 'cybersource' then 'card' else 'other' end as pay
  from trial_registration
),
g as (
  select cast(isoyear(d) as varchar) || '-' || lpad(cast(week(d) as varchar), 2, '0') as week, pay,
         count(distinct customer_id) as trials,
         count(distinct case when customer_id in (select customer_id from converted) then customer_id end) as converted
  from regs group by 1, 2
)
select week, pay, trials, converted, converted / trials as rate from g
