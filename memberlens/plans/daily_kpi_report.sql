-- The 34-line daily membership sheet: every metric group of the day, by label.
select * from (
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
)
union all
select * from (
  with p as (select max("date") as as_of from member_snapshot)
  select 'B0_Active members (current)' as "Metrics", cast(count(distinct customer_id) as double) as num
  from member_snapshot, p
  where "date" = p.as_of and type is not null and type <> 'deactive'
)
union all
select * from (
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
)
union all
select * from (
  with p as (select max("date") - 1 as y from member_snapshot),
  names("Metrics", product_name) as (values
    ('B21_Mo1', 'Dịch Vụ Hội Viên Giao Nhanh (Gói 1 Tháng)'),
    ('B22_Mo3', 'Dịch Vụ Hội Viên Giao Nhanh (Gói 3 Tháng)'),
    ('B23_Mo6', 'Dịch Vụ Hội Viên Giao Nhanh (Gói 6 Tháng)'),
    ('B24_Y1', 'Dịch Vụ Hội Viên Giao Nhanh (Gói 1 Năm)'))
  select n."Metrics", cast(count(distinct s.customer_id) as double) as num
  from member_snapshot s join names n on s.product_name = n.product_name, p
  where s."date" = p.y and s.type is not null and s.type <> 'deactive'
  group by n."Metrics"
)
union all
select * from (
  with p as (select max("date") - 1 as y from member_snapshot),
  d as (
    select o.increment_id, w.code,
           case when timezone('UTC', x.actual_delivery) <= timezone('UTC', o.delivery_commitment_time)
                then 1 else 0 end as ontime
    from shop_order o
    join delivery_order x on x.order_id = o.entity_id
    join warehouse_dim w on w.id = o.processing_warehouse_id and w.region_id = o.shipping_region_id,
    p
    where o.shipping_plan_id = 3 and (o.is_virtual is null or o.is_virtual = 0)
      and o.processing_warehouse_id is not null and o.processing_warehouse_id <> 0
      and o.order_type = 'instock' and o.delivery_commitment_time is not null
      and cast(timezone('UTC', x.actual_delivery) + interval 7 hour as date) = p.y
  ),
  c as (select code, ontime, count(distinct increment_id) as n from d group by code, ontime),
  codes as (
    select * from (
      select code, sum(case when ontime = 1 then n end) as on_time, sum(n) as total from c group by code
    ) where on_time is not null
  ),
  regions("Metrics", code) as (values
    ('E1_SGN', 'SGN'), ('E1_SGN', 'VLN'), ('E2_HN', 'HN'), ('E2_HN', 'BFHN'),
    ('E3_DN', 'DN'), ('E4_CT', 'CT'), ('E5_HP', 'HP'), ('E6_NT', 'NT'))
  select * from (
    select 'D_Percentage on-time (daily)' as "Metrics",
           round(100.0 * sum(on_time) / sum(total), 2) as num from codes
  ) where num is not null
  union all
  select 'E0_deliveries (daily)', cast(sum(total) as double) from codes
  union all
  select r."Metrics", cast(sum(c.total) as double) from codes c join regions r on c.code = r.code
  group by r."Metrics"
)
union all
select * from (
  with p as (select max("date") - 1 as y from member_snapshot),
  d as (
    select o.increment_id, w.code,
           case when timezone('UTC', x.actual_delivery) <= timezone('UTC', o.delivery_commitment_time)
                then 1 else 0 end as ontime
    from shop_order o
    join delivery_order x on x.order_id = o.entity_id
    left join warehouse_dim w on w.id = o.processing_warehouse_id,
    p
    where o.shipping_plan_id = 3 and (o.is_virtual is null or o.is_virtual = 0)
      and o.processing_warehouse_id is not null and o.processing_warehouse_id <> 0
      and o.delivery_commitment_time is not null
      and cast(timezone('UTC', x.actual_delivery) + interval 7 hour as date) = p.y
  ),
  c as (select code, ontime, count(distinct increment_id) as n from d group by code, ontime),
  codes as (
    select * from (
      select code, sum(case when ontime = 1 then n end) as on_time, sum(n) as total from c group by code
    ) where on_time is not null
  )
  select 'E0.1_ordered (daily)' as "Metrics", cast(sum(total) as double) as num from codes
)
union all
select * from (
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
)
union all
select * from (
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
)
union all
select * from (
  with p as (select max("date") - 1 as y from member_snapshot),
  r as (
    select customer_id, cast(timezone('UTC', popup_last_reminded_at) + interval 7 hour as date) as day
    from renewal_reminder
  )
  select 'G1.0_Remind_Daily' as "Metrics", cast(count(distinct case when day = y then customer_id end) as double) as num from r, p
  union all
  select 'G1.1_Remind_Total', cast(count(distinct case when day <= y then customer_id end) as double) from r, p
)
order by "Metrics"
