-- Customers taking a paid renewal subscription per local purchase day, by trial payment.
with pairs as (
  select s.id, t.payment_method
  from member_subscription s join trial_registration t
    on t.customer_id = s.customer_id and t.trial_sub_id <= s.id
),
renewal as (
  select id, bool_or(payment_method = 'cybersource') as card,
         bool_or(payment_method <> 'cybersource') as other
  from pairs where id not in (select trial_sub_id from trial_registration)
  group by id
),
s as (
  select s.customer_id, cast(timezone('UTC', s.created_at) + interval 7 hour as date) as local_date,
         coalesce(r.card, false) as card, coalesce(r.other, false) as other
  from member_subscription s join renewal r on r.id = s.id
  where s.status = 1 and s.created_at is not null
)
select local_date, count(distinct customer_id) as renewals,
       count(distinct case when card then customer_id end) as card,
       count(distinct case when other then customer_id end) as other
from s group by 1
