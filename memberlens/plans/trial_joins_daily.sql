-- Distinct trial customers per local day: total, iOS, Android, card, other payment.
select cast(timezone('UTC', created_at) + interval 7 hour as date) as local_date,
       count(distinct customer_id) as trials,
       count(distinct case when platform = 'mobile-ios' then customer_id end) as ios,
       count(distinct case when platform = 'mobile-android' then customer_id end) as android,
       count(distinct case when payment_method = 'cybersource' then customer_id end) as card,
       count(distinct case when payment_method <> 'cybersource' then customer_id end) as other_payment
from trial_registration
where created_at is not null
group by 1
